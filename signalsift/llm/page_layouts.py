"""Generate synthetic training pages: filler text in common layouts, with the article text known by construction.

The content model uses only structural features, so filler text trains it as well as real prose. Pages mark their
sections with semantic HTML5 tags, descriptive class names, or neither.
"""

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Tags and class names commonly used for each page section.
PAGE_SECTIONS = {
    "article": (
        ("article", "article", "main"),
        ("content", "post", "entry-content", "story", "main"),
    ),
    "comments": ((), ("comments", "discussion", "replies")),
    "footer": (("footer",), ("footer", "site-footer")),
    "header": (("header",), ("header", "masthead")),
    "menu": (("nav",), ("menu", "navbar", "breadcrumbs")),
    "notice": (("aside",), ("ad", "cookie-notice", "promo", "newsletter")),
    "sidebar": (("aside",), ("sidebar", "related", "widget")),
    "wrapper": (("div", "main"), ("container", "row", "page", "content", "main")),
}
_SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gor",
    "lu",
    "mas",
    "ne",
    "pol",
    "ri",
    "sut",
    "ta",
    "vek",
)
_FILLER_WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", "a", "en")
]


class _PageGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.marking = self.choice(("tags", "names", "none"))
        self.blocks: list[str] = []

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.choices(_FILLER_WORDS, k=self.randint(min_words, max_words))
        )

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random() < probability else ""

    def part(self, section: str, html: str, force_hint: bool = False) -> str:
        tags, class_names = PAGE_SECTIONS[section]
        markup_style = (
            self.marking
            if self.random() < 0.8
            else self.choice(("tags", "names", "none"))
        )
        if markup_style == "tags" and tags:
            tag = self.choice(tags)
            return f"<{tag}>{html}</{tag}>"
        tag = self.choice(("div", "div", "div", "section"))
        class_name = (
            self.choice(class_names)
            if force_hint or markup_style != "none"
            else f"c{self.randrange(999)}"
        )
        return f'<{tag} class="{class_name}">{html}</{tag}>'

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.randint(2, 8))
        ]
        return self.choice((f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)))

    def notice(self, force_hint: bool = False) -> str:
        text = self.words(3, 35) + self.maybe(
            0.4, f' <a href="/">{self.words(1, 3)}</a>'
        )
        html = self.choice((text, f"<p>{text}</p>")) + self.maybe(
            0.2, "<button>ok</button>"
        )
        return self.part("notice", html, force_hint)

    def form(self) -> str:
        return f"<form>{self.choice(('<p>', '<h3>', ''))}{self.words(2, 25)}<input><button>go</button></form>"

    def sidebar(self, force_hint: bool = False) -> str:
        html = self.maybe(0.6, f"<h3>{self.words(1, 3)}</h3>") + self.maybe(
            0.85, self.links(8)
        )
        return self.part(
            "sidebar", html + self.maybe(0.4, f"<p>{self.words(8, 70)}</p>"), force_hint
        )

    def comments(self, force_hint: bool = False) -> str:
        tag = self.choice(("div", "div", "li", "article"))
        class_name = "" if self.marking == "none" else "comment"
        byline = self.choice(
            (
                "<div>{}</div>",
                '<p><a href="/">{}</a></p>',
                "<b>{}</b>",
                "" if class_name else "<h4>{}</h4>",
            )
        )
        cards = (
            f'<{tag} class="{class_name}">{byline.format(self.words(1, 3))}<p>{self.words(3, 90)}</p></{tag}>'
            for _ in range(self.choice((1, 2, 3, 5, 14)))
        )
        return self.part(
            "comments",
            self.maybe(0.6, f"<h3>{self.words(1, 2)}</h3>") + "".join(cards),
            force_hint,
        )

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words) + "."
        link_text = self.maybe(0.15, " " + self.words(1, 4))
        self.blocks.append(text + link_text)
        html = f'{text}<a href="/">{link_text}</a>'
        if tag == "br":
            return f"{html}<br>"
        return f"<{tag}>{html}{'<br>' + self.block('br', 1, max_words) if self.random() < 0.03 else ''}</{tag}>"

    def passage(self, paragraph_tag: str, max_words: int) -> str:
        rand = self.random()
        if rand < 0.07:
            return self.block(self.choice(("h2", "h3", "h4")), 1, 8) + self.block(
                paragraph_tag, 1, max_words
            )
        if rand < 0.13:
            outer, inner = self.choice(
                (
                    ("ul", "li"),
                    ("ol", "li"),
                    ("dl", "dd"),
                    ("blockquote", "p"),
                    ("div", "p"),
                )
            )
            return f"<{outer}>{''.join(self.block(inner, 1, 20) for _ in range(self.randint(1, 5)))}</{outer}>"
        if rand < 0.16:
            rows = (
                "<tr>" + self.block(cell, 1, 4) + self.block(cell, 1, 8)
                for cell in ("th", "td", "td")
            )
            return f"<table>{self.maybe(0.5, '<tbody>')}{''.join(rows)}</table>"
        if rand < 0.2:
            return self.block(self.choice(("pre", "blockquote", "figcaption")), 3, 40)
        if rand < 0.25:
            return self.choice((self.notice, self.notice, self.sidebar))(
                force_hint=True
            )
        return self.block(paragraph_tag, 1, self.choice((6, max_words, max_words)))

    def article(self) -> str:
        title = (
            self.block(self.choice(("h1", "h1", "h1", "h2")), 2, 12)
            if self.random() < 0.85
            else ""
        )
        if self.random() < 0.2:
            title = f"<header>{title}{self.maybe(0.5, f'<p class=byline>{self.words(2, 6)}</p>')}</header>"
        if self.random() < 0.05:
            return title + self.block("span", 10, 150)
        paragraph_tag = self.choice(("p",) * 6 + ("div", "br"))
        max_words = self.choice((25, 60, 120))
        wrapper = self.choice(
            (
                "{}",
                "{}",
                "{}",
                "<div>{}</div>",
                "<section>{}</section>",
                '<div class="text">{}</div>',
            )
        )
        section_size = self.choice((1, 2, 3))
        is_uniform = self.random() < 0.15
        body = ""
        for _ in range(self.choice((2, 3, 6) if is_uniform else (1, 1, 2, 3))):
            if is_uniform:
                section = self.block("h2", 1, 6) + "".join(
                    self.block(paragraph_tag, 1, max_words) for _ in range(section_size)
                )
            else:
                section = "".join(
                    self.passage(paragraph_tag, max_words)
                    for _ in range(self.choice((1, 2, 3, 5, 9)))
                )
            body += wrapper.format(section)
        extras = self.maybe(0.15, f"<div>{self.links(3)}</div>") + self.maybe(
            0.1, self.form()
        )
        extras += self.maybe(
            0.1, self.part("footer", self.words(3, 15), True)
        ) + self.maybe(0.15, self.comments(True))
        return title + body + extras

    def header(self) -> str:
        name_template = self.choice(
            ('<h1><a href="/">{}</a></h1>', "<div>{}</div>", "<h1>{}</h1>", "{}")
        )
        tagline = self.maybe(0.4, f"<p>{self.words(3, 14)}</p>")
        return self.part(
            "header",
            name_template.format(self.words(1, 3))
            + tagline
            + self.maybe(0.6, self.links(2)),
        )

    def html(self) -> str:
        if self.random() < 0.06:
            content = (
                self.article()
                if self.random() < 0.6
                else self.block(self.choice(("span", "p", "div")), 1, 80)
            )
            return self.choice((content, self.part("article", content)))
        # Only omit the article on pages with semantic markup; otherwise its absence cannot be detected.
        article = (
            "" if self.marking != "none" and self.random() < 0.04 else self.article()
        )
        article = self.part("article", article) if self.random() < 0.93 else article
        header = self.maybe(0.6, self.header()) + self.maybe(
            0.8, self.part("menu", self.links(2))
        )
        comments = self.maybe(0.4, self.comments()) + self.maybe(0.15, self.form())
        main_column = self.maybe(0.2, self.notice()) + article + comments
        columns = [
            self.maybe(0.2, self.sidebar()),
            main_column,
            self.maybe(0.5, self.sidebar()),
        ]
        footer_content = self.choice(("{}", "<p>{}</p>")).format(
            self.words(3, 35)
        ) + self.maybe(0.5, self.links(2))
        footer = self.maybe(0.9, self.part("footer", footer_content)) + self.maybe(
            0.2, self.notice()
        )
        layout = self.choice(("flat", "flat", "wrapped", "wrapped", "table"))
        if layout == "wrapped":
            columns[1] = self.part("wrapper", columns[1])
        elif layout == "table":
            rows = ["".join(f"<td>{column}</td>" for column in columns)]
            if self.random() < 0.5:
                rows, header, footer = (
                    [f"<td>{header}</td>", *rows, f"<td>{footer_content}</td>"],
                    "",
                    "",
                )
            columns = ["<table>", *(f"<tr>{row}</tr>" for row in rows), "</table>"]
        body = header + self.maybe(0.5, self.notice()) + "".join(columns) + footer
        return self.choices(
            (body, self.part("wrapper", body), f"<form>{body}</form>"), (12, 7, 1)
        )[0]


def generate_page(seed: int) -> dict[str, str]:
    """Generate one page and return its ``html`` and ground-truth article ``text``."""
    generator = _PageGenerator(seed)
    return {"html": generator.html(), "text": "\n".join(generator.blocks)}


def generate_pages(spark: SparkSession, count: int = 1200) -> DataFrame:
    """Return a deterministic DataFrame of ``count`` synthetic pages with columns ``html, text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_page(seed) for seed in batch["id"].to_pylist()]
            )

    return spark.range(count).mapInArrow(generate_batches, "html string, text string")
