"""Pages whose main text is known, to learn from.

Web pages name their parts in few ways, but arrange them in many.  Composed
pages have an article among menus, notices, adverts, sidebars, forms and reader
comments, in random order and number, with the usual tags and names and with words of
real pages.  Pages that mark their article themselves are examples as they are.
"""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm.html_blocks import Block, blocks, hashed

#: Stands before each text that belongs to a composed page's main text.
MAIN = "\ue000"

#: Tags and names that parts of pages usually have.
MAIN_NAMES = "article content post entry story main body text page blog news single hentry maincontent articlebody".split()
PART_NAMES = {
    "header": "header masthead top branding logo banner hero title".split(),
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs links topbar tabs pagination pager categories tags toc".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner adsbygoogle partner teaser".split(),
    "notice": "notice cookie cookies consent gdpr alert message warning banner popup modal overlay info privacy".split(),
    "form": "form search newsletter subscribe signup login contact".split(),
    "sidebar": "sidebar side aside widget secondary related recent popular trending recommended more rail column".split(),
    "share": "share social toolbar actions buttons follow".split(),
    "comments": "comments comment commentlist reply replies discussion respond disqus reviews feedback responses".split(),
    "footer": "footer bottom colophon copyright legal credits".split(),
}
PART_TAGS = {
    "header": "header div".split(),
    "menu": "nav ul div".split(),
    "advert": "div aside section ins".split(),
    "notice": "div aside section".split(),
    "form": "form div".split(),
    "sidebar": "aside div section".split(),
    "share": "div ul".split(),
    "comments": "section div ol ul".split(),
    "footer": "footer div".split(),
}
#: What such parts usually say, besides the page's own words.
PHRASES = {
    "notice": "We use cookies to improve this site.|Accept all|By using this site you agree to our privacy policy.|This page has moved.|Please enable JavaScript.",
    "form": "Search|Subscribe to our newsletter|Your email address|Sign up|Log in|Name|Send",
    "sidebar": "Related articles|Most read|Recent posts|You may also like|Trending",
    "share": "Share|Tweet|Print|Email this page|Follow us",
    "comments": "Comments|Leave a reply|Reply|Report|3 comments|2 days ago|Posted by",
    "footer": "All rights reserved.|Terms of use|Privacy policy|Contact us|© 2024",
    "advert": "Advertisement|Sponsored|Buy now|Ad|Learn more",
}
DEFAULT_WORDS = "the a of and to in is that for it was on with as his they at be this from".split()

#: Tags that pages use to mark what is and isn't their article.
_ARTICLE, _OTHER = {hashed(f"<{t}") for t in ("article", "main")}, {hashed(f"<{t}") for t in ("nav", "aside", "footer", "form")}
_COMMENTS = {hashed(name) for name in ("comment", "comments", "respond", "ad", "ads", "advert", "related", "share", "newsletter")}


class Composer:
    """Writes pages at random, the same ones for the same seed and words."""

    def __init__(self, words: list[str], seed: int) -> None:
        self.words, self.draw = words or DEFAULT_WORDS, random.Random(seed)
        self.common = [*DEFAULT_WORDS, *" ".join(PHRASES.values()).replace("|", " ").split()]

    def chance(self, share: float) -> bool:
        return self.draw.random() < share

    def phrase(self, low: int, high: int) -> str:
        # Any text may have the words of menus and notices.
        words = self.common if self.chance(0.1) else self.words
        text = " ".join(self.draw.choices(words, k=round(low * (high / low) ** self.draw.random())))
        return text.replace("&", "&amp;").replace("<", "&lt;")

    def sentence(self, low: int = 3, high: int = 120) -> str:
        return self.phrase(low, high).capitalize() + self.draw.choice("....?!")

    def names(self, usual: list[str], share: float = 0.97) -> str:
        """A class, an id or both, perhaps with further words; at times none or one that tells nothing."""
        found = []
        for attribute in self.draw.choice(("class", "id", "class id")).split():
            name = self.draw.choice(usual) if self.chance(share) else self.draw.choice(("box", "inner", "row", "col", "block", "wrap"))
            shape = self.draw.choice(("{}", "{}", "{}", "site-{}", "{}-wrapper", "{}_list", "{} clearfix", "page-{}", "{}-1", "js-{}"))
            found.append(f' {attribute}="{shape.format(name)}"')
        return "".join(found) if self.chance(share) else ""

    def list_of(self, items: list[str], tag: str = "li") -> str:
        return "".join(f"<{tag}>{item}</{tag}>" for item in items)

    def link(self, text: str) -> str:
        return f'<a href="/{self.draw.randrange(1000)}">{text}</a>'

    def part(self, kind: str) -> str:
        """A part that isn't main text."""
        tag = self.draw.choice(PART_TAGS[kind])
        # A tag that says enough often stands alone.
        names = "" if tag in ("nav", "footer", "header", "aside", "form") and self.chance(0.5) else self.names(PART_NAMES[kind])
        phrase = lambda: self.draw.choice(PHRASES[kind].split("|")) if kind in PHRASES and self.chance(0.5) else self.phrase(1, 6)
        some = lambda make, low, high: [make() for _ in range(self.draw.randint(low, high))]
        if kind in ("menu", "share") or (kind == "sidebar" and self.chance(0.5)):
            links = some(lambda: self.link(phrase()), 2, 12)
            inner = self.list_of(links) if tag in ("ul", "ol") else f"<ul>{self.list_of(links)}</ul>" if self.chance(0.7) else " | ".join(links)
            if kind == "sidebar":
                inner = f"<h3>{phrase()}</h3>{inner}"
        elif kind == "comments":
            item = "li" if tag in ("ol", "ul") else self.draw.choice(("div", "article", "p", "li"))
            by = lambda: f"<div{self.names(['author', 'user', 'date', 'meta'])}>{phrase()}</div>"
            one = lambda: f"<{item}{self.names(PART_NAMES[kind])}>{by() if self.chance(0.4) else ''}{self.paragraphs('', 1, 3)}</{item}>"
            inner = (f"<h3>{phrase()}</h3>" if self.chance(0.6) else "") + "".join(some(one, 1, 6))
        elif kind == "form":
            inner = "".join(some(lambda: self.draw.choice(("<label>{}</label><input name=q>", "<p>{}</p>", "<button>{}</button>")).format(phrase()), 1, 4))
        else:
            inner = "".join(self.paragraphs("", 1, 2) if self.chance(0.5) else self.draw.choice(("<p>{}</p>", "{}", "<div>{}</div>")).format(phrase()) for _ in range(self.draw.randint(1, 3)))
        return f"<{tag}{names}>{inner}</{tag}>"

    def paragraphs(self, mark: str, low: int, high: int) -> str:
        """Running text: mostly paragraphs, some of them a word or two or repeated, closed or not."""
        found = []
        for _ in range(self.draw.randint(low, high)):
            text = mark + self.sentence(*((1, 4) if self.chance(0.2) else (4, 150)))
            shape = self.draw.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<p>{}", "<div>{}</div>") if mark else ("<p>{}</p>", "<p>{}</p>", "{}"))
            found += [shape.format(text)] * (self.draw.randint(2, 60) if mark and self.chance(0.01) else 1)
        return "".join(found)

    def article(self) -> str:
        inner = f"<h1>{MAIN}{self.phrase(2, 15)}</h1>" if self.chance(0.8) else ""
        for _ in range(self.draw.choice((1, 1, 1, 2, 4))):
            inner += self.paragraphs(MAIN, 1, 150 if self.chance(0.03) else self.draw.choice((3, 8, 20)))
            if self.chance(0.15):
                inner += f"<ul>{self.list_of([MAIN + self.phrase(1, 20) for _ in range(self.draw.randint(2, 6))])}</ul>"
            if self.chance(0.15):
                inner += f"<{(tag := self.draw.choice(('h2', 'h3', 'blockquote', 'pre', 'figcaption')))}>{MAIN}{self.phrase(1, 20)}</{tag}>"
            if self.chance(0.2):
                inner += self.part(self.draw.choice(("advert", "sidebar", "share", "form", "notice")))
        if self.chance(0.1):
            inner += self.part("comments")
        for _ in range(self.draw.choice((1, 1, 2, 3))):
            tag = self.draw.choice(("article", "article", "main", "div", "div", "section", "td"))
            inner = f"<{tag}{'' if tag in ('article', 'main') and self.chance(0.5) else self.names(MAIN_NAMES)}>{inner}</{tag}>"
        return inner

    def page(self) -> str:
        before = [k for k, share in (("header", 0.5), ("notice", 0.3), ("menu", 0.8), ("menu", 0.2), ("advert", 0.5), ("form", 0.2), ("sidebar", 0.2)) if self.chance(share)]
        after = [k for k, share in (("share", 0.2), ("comments", 0.5), ("sidebar", 0.4), ("advert", 0.3), ("form", 0.2), ("notice", 0.2), ("menu", 0.1)) if self.chance(share)]
        self.draw.shuffle(before)
        self.draw.shuffle(after)
        after += ["footer"] * self.chance(0.8)
        body = "".join([*map(self.part, before), self.article() if self.chance(0.97) else "", *map(self.part, after)])
        for _ in range(self.draw.choice((0, 0, 1, 2))):
            tag = self.draw.choice(("div", "div", "form", "table"))
            body = f"<{tag}{self.names(['page', 'wrapper', 'container', 'site', 'layout', 'root', 'app'])}>{body}</{tag}>"
        return f"<html><head><title>{self.phrase(2, 9)}</title></head><body>{body}</body></html>"


def _own_labels(page: list[Block]) -> np.ndarray | None:
    """Which blocks a page marks as its article by itself, if it does."""
    labels = np.array([bool(_ARTICLE & set(b.path)) and not (_OTHER | _COMMENTS) & set(b.path) for b in page], float)
    return labels if labels.any() else None


def labelled_pages(pages: list[str | None], composed: int, seed: int) -> list[tuple[list[Block], np.ndarray]]:
    """The blocks of composed pages, and of those given that mark their article, with 1 for main text."""
    found, words = [], set()
    for page in map(blocks, pages):
        words.update(word for block in page for word in block.text.split())
        labels = _own_labels(page)
        if labels is not None:
            found.append((page, labels))
    composer = Composer(sorted(words), seed)
    for _ in range(composed):
        page = blocks(composer.page())
        labels = np.array([b.text.startswith(MAIN) for b in page], float)
        found.append(([b._replace(text=b.text.removeprefix(MAIN)) for b in page], labels))
    return found
