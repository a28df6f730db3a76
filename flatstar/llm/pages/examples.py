"""Synthetic pages with random layouts and known main text, for training when no labelled data is available."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from flatstar.llm.pages.dom import HINTS
from flatstar.sources.scratch import materialize

# The semantic HTML tag for each page section.
SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Class names for layout wrappers, some of which contain misleading hints.
WRAPPER_NAMES = (
    "wrap",
    "page",
    "container",
    "row",
    "inner",
    "site-content",
    "main",
    "has-sidebar",
    "ads-on nav-open",
)
BLOCK_TAG = re.compile(r"<(?!/?a\b)")


def generate_synthetic_pages(spark: SparkSession, count: int = 1200) -> DataFrame:
    """Generate `count` deterministic rows of `page_id`, `html` and main `text`."""

    def generate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (page_id, *SyntheticPageGenerator(Random(page_id)).page())
                for page_id in batch["id"].tolist()
            ]
            yield pd.DataFrame(rows, columns=["page_id", "html", "text"])

    # Materialize so that downstream tasks don't need a second Python worker.
    return materialize(
        spark.range(count).mapInPandas(
            generate_batches, "page_id long, html string, text string"
        )
    )


class SyntheticPageGenerator:
    """Generates one page. Instances vary in how often they use semantic tags and descriptive class names."""

    def __init__(self, rng: Random):
        self._random = rng
        self._semantic = rng.choice([0, 0, 0.5, 1, 1])
        self._telling = rng.choice([0, 0.7, 1, 1, 1])
        self._clutter = rng.choice([0.1, 0.3, 0.6])
        self._paragraph = rng.choice(["p"] * 5 + ["div"])
        self._main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        """Return the page's HTML and its main text."""
        before = self._some(self._advert, self._menu, self._notice)
        after = self._some(
            self._comments,
            self._comments,
            self._sidebar,
            self._form,
            self._advert,
            self._extras,
        )
        columns = [
            self._wrapped(before + self._article() + after, "main"),
            self._some(self._sidebar, self._sidebar),
        ]
        self._random.shuffle(columns)
        if self._chance(0.1) and not self._semantic:
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        top = self._some(self._notice) + self._random.choice(
            [self._header, self._menu]
        )() * self._chance(0.8)
        bottom = self._footer() * self._chance(0.85) + self._some(self._notice)
        body = (
            top
            + self._advert() * self._chance(0.3)
            + self._wrapped("".join(columns))
            + bottom
        )
        if self._chance(0.03):
            body = f"<form>{body}</form>"
        return f"<html><body>{self._wrapped(body)}</body></html>", "\n\n".join(
            self._main_blocks
        )

    def _article(self) -> str:
        title = (
            self._main(self._random.choice(["h1"] * 7 + ["h2"]), self._line())
            if self._chance(0.9)
            else ""
        )
        title += self._some(self._extras)
        if self._chance(0.2):
            title = self._part("header", title)
        blocks = [self._main(self._paragraph, self._prose())]
        blocks += [
            self._article_block()
            for _ in range(self._random.choice([0, 1, 2, 3, 5, 8, 14, 30]))
        ]
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._part("content", body)
        body += self._some(
            self._extras, self._comments, self._footer, self._sidebar
        ) * self._chance(0.5)
        prefix, inner = (title, body) if self._chance(0.1) else ("", title + body)
        return prefix + self._part(
            "content", inner, self._random.choice(["article"] * 5 + ["main"])
        )

    def _article_block(self) -> str:
        draw = self._random.random()
        item_range = range(self._random.randint(2, 4))
        if draw < 0.07:
            return self._main(self._random.choice(["h2", "h3"]), self._line())
        if draw < 0.11:
            return f"<ul>{''.join(self._main('li', self._line()) for _ in item_range)}</ul>"
        if draw < 0.13:
            rows = (
                f"<tr>{self._main('td', self._words(2))}{self._main('td', self._line())}</tr>"
                for _ in item_range
            )
            return f"<table>{''.join(rows)}</table>"
        if draw < 0.19:
            tag = self._random.choice(["blockquote", "section", "div"])
            return f"<{tag}>{''.join(self._main('p', self._prose()) for _ in item_range)}</{tag}>"
        if draw < 0.21:
            return self._main(
                self._random.choice(["pre", "blockquote", "div"]), self._prose()
            )
        if draw < 0.225:
            return f"<figure><img>{self._main('figcaption', self._line())}</figure>"
        if draw < 0.225 + self._clutter * self._telling / 5:
            return self._random.choice(
                [self._advert, self._advert, self._sidebar, self._form, self._notice]
            )()
        return self._main(self._paragraph, self._prose())

    def _main(self, tag: str, text: str) -> str:
        self._main_blocks.append(text)
        words = text.split(" ")
        if self._chance(0.25):
            link_slice = slice(
                len(words) // 2, len(words) // 2 + self._random.choice([1, 1, 3, 8])
            )
            words[link_slice] = [self._link(" ".join(words[link_slice]))]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        template = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>", "{}"]
        )
        brand = template.format(self._random.choice([self._link, str])(self._words(2)))
        return self._part(
            "header",
            brand + self._loose(self._line()) * self._chance(0.3) + self._menu(),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._links() * self._chance(0.5) + self._loose(f"&copy; {self._prose(2)}"),
        )

    def _sidebar(self) -> str:
        teaser = self._random.choice(
            [
                self._links,
                lambda: self._link(self._line()) + self._loose(self._prose(3)),
            ]
        )
        items = (f"<div>{teaser()}</div>" for _ in range(self._random.randint(1, 2)))
        return self._part(
            "sidebar",
            self._heading()
            + "".join(items)
            + self._loose(self._prose()) * self._chance(0.3),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._loose(self._random.choice([self._link, str, str])(self._prose(3))),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._loose(self._prose(3))
            + self._link(self._words(2)) * self._chance(0.5),
        )

    def _form(self) -> str:
        return self._part(
            "form",
            f"{self._heading()}{self._loose(self._prose(2))}<label>{self._words(1)}</label>",
        )

    def _extras(self) -> str:
        return self._part(
            "extras",
            self._random.choice(
                [self._links(), f"{self._words(2)} {self._link('it')}"]
            ),
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        attrs = self._name("comments") * self._chance(0.7)
        author_template = self._random.choice(
            ["<div>{}</div>", "<b>{}</b>", self._link("{}"), "<h4>{}</h4>", ""]
        )
        comments = (
            f"<{tag}{attrs}>{author_template.format(self._words(2))}<p>{self._prose()}</p></{tag}>"
            for _ in range(self._random.choice([1, 2, 3, 6]))
        )
        thread = f"<ol>{''.join(comments)}</ol>" if tag == "li" else "".join(comments)
        return self._part("comments", self._heading() + thread, "section")

    def _part(self, role: str, inner: str, tag: str = "div") -> str:
        tag = SEMANTIC_TAGS.get(role, tag) if self._chance(self._semantic) else "div"
        attrs = (
            self._name(role) if tag in ("div", "section") or self._chance(0.3) else ""
        )
        if (
            tag == "div"
            and not BLOCK_TAG.search(inner)
            and self._chance(0.4 * self._telling)
        ):
            tag = "p"
        return f"<{tag}{attrs}>{inner}</{tag}>"

    def _name(self, role: str) -> str:
        if not self._chance(self._telling):
            return f' class="x{self._words(1)}"' * self._chance(0.7)
        template = self._random.choice(
            ["{}", "{}", "{}", "site-{}", "{}-box", "post-{}", "main-{}", "{}-content"]
        )
        return f' class="{template.format(self._random.choice(HINTS[role].split()))}"'

    def _wrapped(self, inner: str, tag: str = "div") -> str:
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 2])):
            inner = f'<div class="{self._random.choice(WRAPPER_NAMES) * self._chance(self._telling)}">{inner}</div>'
        return (
            f"<{tag}>{inner}</{tag}>" if self._chance(self._semantic * 0.4) else inner
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in dict.fromkeys(
                build for build in builders if self._chance(self._clutter)
            )
        )

    def _links(self) -> str:
        links = [
            self._link(self._words(self._random.randint(1, 3)))
            for _ in range(self._random.randint(2, 5))
        ]
        return (
            f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
            if self._chance(0.5)
            else " | ".join(links)
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(2)}</h3>" * self._chance(0.6)

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.5) else f" {text} "

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _prose(self, max_sentences: int = 12) -> str:
        sentence_count = min(self._random.choice([1, 1, 2, 3, 4, 6, 12]), max_sentences)
        text = ". ".join(
            self._words(self._random.randint(1, 22)) for _ in range(sentence_count)
        )
        return text + "." * self._chance(0.85)

    def _line(self) -> str:
        return self._words(self._random.randint(1, 12)) + "." * self._chance(0.3)

    def _words(self, count: int) -> str:
        return " ".join(
            self._random.choices(["ka", "lome", "tirun", "mevalo", "sobanire"], k=count)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
