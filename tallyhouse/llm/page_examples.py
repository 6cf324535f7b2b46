"""Synthetic labelled pages for training the block labeller, built from a word list and random, realistic layouts.

They cover cases that a crawl's well-annotated pages do not: layouts with no semantic tags or meaningful class names.
"""

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "article": (
        "article",
        ["content", "post", "entry-content", "story", "article-body", "main"],
    ),
    "menu": ("nav", ["menu", "navbar", "site-nav", "breadcrumbs"]),
    "header": ("header", ["header", "masthead", "topbar"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget", "share"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "banner"]),
    "advert": ("div", ["ad", "advert", "sponsored-content", "promo"]),
    "comments": ("section", ["comments", "discussion", "responses"]),
    "form": ("form", ["newsletter", "search", "login"]),
}
_PAGE_WRAPPERS = [
    "<div>{}</div>",
    '<div id="content">{}</div>',
    '<div class="has-sidebar">{}</div>',
    "<form>{}</form>",
]
_COMMENT_WRAPPERS = [
    "{}",
    '<div class="comment">{}</div>',
    "<article>{}</article>",
    '<div class="content">{}</div>',
]
_FILLER_WORDS = "the of and to in is that for it with as was on be by at this from or have not are but all were when".split()


def generate_synthetic_pages(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield `count` random (HTML, main text) pairs."""
    rng = Random(seed)
    for _ in range(count):
        generator = _LayoutGenerator(
            rng,
            words or _FILLER_WORDS,
            rng.choice(["semantic", "semantic", "named", "named", "bare"]),
        )
        yield generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, rng: Random, words: Sequence[str], style: str):
        self._random = rng
        self._words = words
        self._style = style
        self.main_blocks: list[str] = []

    def page(self) -> str:
        top = self._some(
            notice=0.3, header=0.5, menu=0.8, advert=0.4, form=0.15, sidebar=0.2
        )
        middle = self._article() + self._some(advert=0.2, sidebar=0.3, comments=0.45)
        if self._chance(0.4):
            middle = (
                f"<main>{middle}</main>"
                if self._style == "semantic"
                else f"<div>{middle}</div>"
            )
        bottom = self._some(sidebar=0.3, form=0.2, footer=0.85, notice=0.2)
        body = middle if self._chance(0.05) else top + middle + bottom
        if self._style != "semantic" and self._chance(0.15):
            body = f"<table><tr><td>{top}</td><td>{middle}</td></tr><tr><td>{bottom}</td></tr></table>"
        wrapper = self._random.choice(_PAGE_WRAPPERS) if self._chance(0.4) else "{}"
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def _article(self) -> str:
        parts = []
        if self._chance(0.9):
            headline = self._main(self._random.choice(["h1", "h1", "h1", "h2"]), 1, 12)
            has_header = self._style == "semantic" and self._chance(0.2)
            parts.append(f"<header>{headline}</header>" if has_header else headline)
        paragraph_tag = self._random.choice(["p"] * 6 + ["div", "br"])
        for _ in range(self._random.choice([1, 2, 3, 4, 6, 8, 12, 20])):
            parts.append(
                self._main(paragraph_tag, 1, self._random.choice([6, 40, 40, 120]))
            )
            if self._chance(0.2):
                parts.append(self._inset())
            if self._style != "bare":
                parts.append(
                    self._some(
                        advert=0.05, sidebar=0.03, form=0.02, notice=0.02, hidden=0.01
                    )
                )
        if self._style != "bare":
            parts.append(self._some(footer=0.1, menu=0.05, comments=0.15))
        return (
            "".join(parts)
            if self._style == "bare" and self._chance(0.2)
            else self._wrap("article", "".join(parts))
        )

    def _inset(self) -> str:
        match self._random.choice(
            ["h2", "h3", "blockquote", "pre", "figcaption", "list", "table", "section"]
        ):
            case "list":
                return f"<ul>{''.join(self._main('li', 1, 20) for _ in range(self._random.randint(2, 5)))}</ul>"
            case "table":
                return f"<table><tr>{''.join(self._main('td', 1, 6) for _ in range(4))}</tr></table>"
            case "section":
                return f"<section>{self._main('h2', 1, 8)}<div>{self._main('p', 5, 60)}</div></section>"
            case tag:
                return self._main(tag, 2, 16)

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._sentence(min_words, max_words)
        self.main_blocks.append(" ".join(words))
        fragments = [escape(word) for word in words]
        if len(words) > 4 and self._chance(0.25):
            fragments[2] = f'<a href="/more">{fragments[2]}</a>'
        elif self._style != "bare" and self._chance(0.04):
            fragments = ['<a href="/more">', *fragments, "</a>"]
        return (
            f"{' '.join(fragments)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(fragments)}</{tag}>"
        )

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._boilerplate(section)
            for section, probability in probabilities.items()
            if self._chance(probability)
        )

    def _boilerplate(self, section: str) -> str:
        choose = self._random.choice
        match section:
            case "hidden":
                return f"<div hidden>{self._text('p', 3, 30)}</div>"
            case "menu":
                inner_html = self._links()
            case "header":
                inner_html = self._text(choose(["h1", "div", "a", "p"]), 1, 8) + choose(
                    ["", self._links()]
                )
            case "sidebar":
                teaser = self._text("a", 2, 8) + self._text("p", 8, 30)
                teaser = (
                    f"<article>{teaser}</article>"
                    if self._style == "semantic"
                    else teaser
                )
                inner_html = choose(["", self._text("h3", 1, 4)]) + choose(
                    [self._links(), self._text("p", 8, 60), teaser]
                )
            case "form":
                inner_html = (
                    self._text(choose(["label", "p"]), 2, 16)
                    + "<input>"
                    + self._text("button", 1, 2)
                )
            case "comments":
                inner_html = choose(["", self._text("h3", 1, 3)]) + self._comments()
            case _:
                button = choose(["", "", self._text("button", 1, 2)])
                inner_html = (
                    self._text(choose(["span", "span", "p", "a"]), 1, 40) + button
                )
        return self._wrap(section, inner_html)

    def _comments(self) -> str:
        choose = self._random.choice
        wrapper = choose(
            [
                "<div>{}</div>",
                "<ul><li>{}</li></ul>",
                *_COMMENT_WRAPPERS * (self._style != "bare"),
            ]
        )
        author_tag = choose(["b", "a", "h4"])
        count = choose([1, 2, 5])
        posts = (
            self._text(author_tag, 1, 3) * self._chance(0.8) + self._text("p", 3, 70)
            for _ in range(count)
        )
        return "".join(map(wrapper.format, posts))

    def _wrap(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style == "bare":
            return f"<div>{inner_html}</div>"
        if (
            self._style == "semantic"
            and tag not in ("div", "section")
            and self._chance(0.8)
        ):
            tag = "main" if section == "article" and self._chance(0.2) else tag
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if self._style == "semantic" else "div"
        return f'<{tag} class="{self._random.choice(class_names)}">{inner_html}</{tag}>'

    def _links(self) -> str:
        links = [
            self._text("a", 1, self._random.choice([1, 2, 8]))
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _text(self, tag: str, min_words: int, max_words: int) -> str:
        return (
            f"<{tag}>{escape(' '.join(self._sentence(min_words, max_words)))}</{tag}>"
        )

    def _sentence(self, min_words: int, max_words: int) -> list[str]:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        if max_words > 12 and self._chance(0.8):
            words[-1] += "."
        return words

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
