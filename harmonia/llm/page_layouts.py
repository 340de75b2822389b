"""Labelled web pages to learn from, composed of the parts that pages usually have.

Every page is laid out anew: with elements that name their purpose or plain ones, with or without
class names, and with adverts, notices, forms and reader comments beside or inside the article. The
attribute ``data-main`` marks what is main text (1) and what is not (0). The words have no meaning;
only the shape of the text is learned from.
"""

from __future__ import annotations

import random

# Element and attributes that pages use for each part; the part's name is drawn from the words.
PARTS = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navbar", "breadcrumbs", ""]),
    "top": (["header", "div"], ["header", "masthead", "banner", "logo", ""]),
    "bottom": (["footer", "div"], ["footer", "copyright", "legal", ""]),
    "side": (["aside", "div", "section"], ["sidebar", "widget", "related", "popular"]),
    "advert": (["div", "aside", "section"], ["ad", "advert", "sponsored", "promo", "ads-box"]),
    "notice": (["div", "section", "dialog"], ["cookie-notice", "consent", "alert", "popup", "modal"]),
    "comments": (["section", "div", "ol"], ["comments", "discussion", "comment-list", "replies"]),
    "form": (["form"], ["search", "newsletter", "login", "contact", ""]),
    "share": (["div", "ul", "p"], ["share", "social", "tags", "byline"]),
}
ARTICLES = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"),
            ("div", "post entry"), ("section", "story"), ("div", "")]


class _Writer:
    def __init__(self, seed: int) -> None:
        self.pick = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.pick
        return " ".join("".join(pick.choice("bcdfglmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
                        for _ in range(pick.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(3, 20).capitalize() + self.pick.choice("...!?") for _ in range(self.pick.randint(low, high)))

    def links(self, low: int, high: int, wrap: str = "{}") -> str:
        return "".join(wrap.format(f'<a href="/{k}">{self.words(1, 4)}</a>') for k in range(self.pick.randint(low, high)))

    def part(self, kind: str) -> str:
        tag, name = map(self.pick.choice, PARTS[kind])
        inside = {
            "menu": lambda: self.links(2, 9, "<li>{}</li>" if tag == "ul" else self.pick.choice(["{} ", "<ul><li>{}</li></ul>", "<div>{}</div>"])),
            "top": lambda: self.pick.choice([self.words(1, 4), f"<h1>{self.words(1, 3)}</h1><p>{self.words(2, 7)}</p>", self.links(1, 4)]),
            "bottom": lambda: self.pick.choice(["&copy; ", "", "<p>&copy; "]) + self.pick.choice([self.words(2, 9), self.sentences(1, 2), self.links(2, 6)]),
            "side": lambda: f"<h3>{self.words(1, 3)}</h3>" + self.pick.choice([self.links(3, 8, "<li>{}</li>"), f"<p>{self.sentences(1, 3)}</p>"]),
            "advert": lambda: self.pick.choice([self.sentences(1, 2), f"<p>{self.sentences(1, 3)}</p>", self.links(1, 2), self.words(2, 12)]),
            "notice": lambda: f"<p>{self.sentences(1, 3)}</p><button>{self.words(1, 2)}</button>",
            "comments": lambda: f"<h3>{self.words(1, 2)}</h3>" + "".join(
                f"<div><b>{self.words(1, 2)}</b><p>{self.sentences(1, 6)}</p></div>" for _ in range(self.pick.randint(1, 6))),
            "form": lambda: f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>" + self.pick.choice(["", f"<p>{self.sentences(1, 2)}</p>"]),
            "share": lambda: self.links(1, 5, self.pick.choice(["{} ", "<span>{}</span>"])),
        }[kind]()
        named = f' {self.pick.choice(["class", "id"])}="{name}"' if name else ""
        return f'<{tag} data-main="0"{named}>{inside}</{tag}>'

    def block(self) -> str:
        roll = self.pick.random()
        if roll < 0.7:
            text = self.sentences(1, 12)
            return f"<p>{text} {self.links(1, 2)} {self.sentences(1, 2)}</p>" if roll < 0.12 else f"<p>{text}</p>"
        if roll < 0.78:
            return f"<h2>{self.words(1, 8)}</h2>"
        if roll < 0.84:
            return "<ul>" + "".join(f"<li>{self.words(2, 15)}</li>" for _ in range(self.pick.randint(2, 6))) + "</ul>"
        if roll < 0.88:
            return f"<blockquote>{self.sentences(1, 3)}</blockquote>"
        if roll < 0.91:
            return "<table>" + "".join(f"<tr><td>{self.words(1, 3)}</td><td>{k}</td></tr>" for k in range(self.pick.randint(2, 5))) + "</table>"
        if roll < 0.96:
            return f"<p>{self.words(1, 6)}.</p>"
        return f"{self.sentences(1, 4)}<br>{self.sentences(1, 4)}"

    def article(self) -> str:
        tag, name = self.pick.choice(ARTICLES)
        blocks = [self.block() for _ in range(self.pick.choice([1, 2, 4, 8, 15, 30]))]
        for kind in self.pick.sample(["advert", "share", "side", "form", "comments"], self.pick.choice([0, 0, 1, 2])):
            blocks.insert(len(blocks) if kind == "comments" else self.pick.randint(0, len(blocks)), self.part(kind))
        title = f"<h1>{self.words(2, 14)}</h1>"
        title = self.pick.choice([title, title, f"<header>{title}</header>", f'<h1>{self.sentences(1, 1)}</h1>', ""])
        named = f' class="{name}"' if name else ""
        return f'<{tag} data-main="1"{named}>{title}{"".join(blocks)}</{tag}>'

    def page(self) -> str:
        chance = lambda kind, share: self.part(kind) if self.pick.random() < share else ""
        before = [chance("notice", 0.3), chance("top", 0.5), chance("menu", 0.8), chance("form", 0.2), chance("advert", 0.5)]
        after = [chance("side", 0.4), chance("advert", 0.3), chance("comments", 0.3), chance("notice", 0.1), chance("bottom", 0.8)]
        middle = self.article()
        if self.pick.random() < 0.4:
            middle = f'<div class="{self.pick.choice(["wrapper", "container", "page", "row"])}">{middle}{after.pop(0)}</div>'
        return f'<html><body data-main="0">{"".join(before)}{middle}{"".join(after)}</body></html>'


def labelled_pages(pages: int, seed: int = 1) -> list[str]:
    """Labelled pages of different layouts; the same seed gives the same pages."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(pages)]
