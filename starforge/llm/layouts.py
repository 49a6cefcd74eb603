"""Made-up web pages whose main text is known, for training a page reader.

A page is put together from parts such as menus, notices and an article. Each
part gets an element and a name that web pages commonly use for it, or, now
and then, a bare ``div``. The attribute ``data-main`` says whether the text
inside belongs to the article; readers must not look at it otherwise.
"""

from __future__ import annotations

from random import Random

# Elements and class names that pages commonly give to each part.
PARTS = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs topnav links tabs pagination pager"),
    "header": ("header div", "header masthead banner top branding logo site-header"),
    "footer": ("footer div", "footer copyright legal site-footer bottom colophon"),
    "sidebar": ("aside div section", "sidebar aside related widget recommended trending popular more-stories rail"),
    "notice": ("div section aside", "cookie consent notice gdpr alert popup modal newsletter subscribe paywall"),
    "advert": ("div aside section ins", "ad ads advert advertisement sponsored promo sponsor adsense banner-ad"),
    "form": ("form div", "form search login signup contact-form"),
    "comments": ("section div ol", "comments comment replies discussion disqus responses comment-list"),
    "share": ("div ul", "share social sharing share-buttons follow"),
}
ARTICLE = ("article main div section", "article post content entry story article-body post-content entry-content main text body")
WRAPPERS = ("div section main", "container wrapper page layout row site inner")


def _open(random: Random, kind: tuple[str, str], main: bool | None = None, bare: float = 0.1) -> tuple[str, str]:
    """An opening and a closing tag."""
    tags, names = kind
    tag = "div" if random.random() < bare else random.choice(tags.split())
    plain = tag != "div" and random.random() < 0.5 or random.random() < bare
    name = "" if plain else f' {random.choice(("class", "class", "id"))}="{random.choice(names.split())}"'
    label = "" if main is None else f' data-main="{int(main)}"'
    return f"<{tag}{name}{label}>", f"</{tag}>"


def _text(random: Random, most: int) -> str:
    words = int(most ** random.random())
    return " ".join("x" * random.randint(1, 11) for _ in range(words)) + "."


def _paragraphs(random: Random, most: int) -> str:
    return "".join(f"<p>{_text(random, 200)}</p>" for _ in range(random.randint(1, most)))


def _part(random: Random, name: str) -> str:
    start, end = _open(random, PARTS[name], main=False)
    if name in ("menu", "share") or name in ("sidebar", "footer") and random.random() < 0.5:
        items = "".join(f'<li><a href="#">{_text(random, 5)}</a></li>' for _ in range(random.randint(2, 12)))
        return f"{start}<ul>{items}</ul>{end}"
    if name == "comments":
        return start + "".join(f"<div>{_paragraphs(random, 2)}</div>" for _ in range(random.randint(1, 8))) + end
    if name == "form":
        return f"{start}<label>{_text(random, 6)}</label><input>{end}"
    if random.random() < 0.5:
        return f"{start}{_text(random, 60)}{end}"
    title = f"<h{random.randint(1, 4)}>{_text(random, 8)}</h4>" if random.random() < 0.4 else ""
    return f"{start}{title}{_paragraphs(random, 3)}{end}"


def _article(random: Random) -> str:
    start, end = _open(random, ARTICLE, main=True)
    blocks = [f"<h1>{_text(random, 20)}</h1>"] if random.random() < 0.8 else []
    for _ in range(int(40 ** random.random())):
        kind = random.random()
        if kind < 0.8:
            blocks.append(f"<p>{_text(random, 300)}</p>")
        elif kind < 0.86:
            blocks.append(f"<h{random.randint(2, 4)}>{_text(random, 10)}</h4>")
        elif kind < 0.9:
            blocks.append("<ul>" + "".join(f"<li>{_text(random, 40)}</li>" for _ in range(random.randint(2, 8))) + "</ul>")
        elif kind < 0.93:
            blocks.append(f"<blockquote>{_paragraphs(random, 2)}</blockquote>")
        elif kind < 0.95:
            blocks.append("<table>" + f"<tr><td>{_text(random, 5)}</td><td>{_text(random, 5)}</td></tr>" * random.randint(2, 6) + "</table>")
        elif kind < 0.97:
            blocks.append(f'<p><a href="#">{_text(random, 30)}</a></p>')
        else:
            blocks.append(_part(random, random.choice(("advert", "share", "notice", "sidebar", "form"))))
    if random.random() < 0.15:
        blocks.append(_part(random, "comments"))
    if random.random() < 0.2:
        inner = _open(random, ARTICLE)
        blocks = [inner[0], *blocks, inner[1]]
    return start + "".join(blocks) + end


def made_up_page(random: Random) -> str:
    """One page, in which most parts may be missing."""

    def some(*names: str) -> list[str]:
        return [_part(random, n) for n in names if random.random() < 0.45]

    middle = [*some("menu", "advert", "notice"), _article(random), *some("share", "comments", "sidebar", "advert", "form")]
    if random.random() < 0.5:
        start, end = _open(random, WRAPPERS)
        middle = [start, *middle, end]
    return "<html><body>" + "".join([*some("header", "menu", "notice", "advert"), *middle, *some("sidebar", "notice", "footer", "footer")]) + "</body></html>"
