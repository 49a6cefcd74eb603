"""Code tables used by the cleansing rules.

Keys are upper-case codes as they appear after trimming spaces and
upper-casing the source text; values are the standard labels the cleansed
layer stores. Anything not listed becomes ``UNKNOWN``.
"""

UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL_STATUS = {"M": "Married", "S": "Single"}

# CRM gender codes; full words are deliberately not accepted.
CRM_GENDER = {"F": "Female", "M": "Male"}

# ERP gender text, where both letters and full words occur.
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# Product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country codes and aliases; other country text passes through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
