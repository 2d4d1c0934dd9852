"""Synthetic labelled web pages in common layout styles, used as seed training data."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# How each layout style wraps a page section: with a semantic element, a descriptive class, or neither.
_STYLES = ("elements", "classes", "anonymous", "anonymous", "table")
_ELEMENT_OF = {
    "menu": "nav",
    "header": "header",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}
# Templates for an article's headline, paragraphs and other content.
_HEADLINES = (*["<h1>{}</h1>"] * 3, "<h2>{}</h2>", "<div><h1>{}</h1></div>")
_PARAGRAPHS = (
    *["<p>{}</p>"] * 5,
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br><br>",
)
_INSETS = (
    "<h2>{}</h2>",
    "<ul><li>{}</li><li>{}</li></ul>",
    "<blockquote><p>{}</p></blockquote>",
    "<pre>{}</pre>",
    '<p><a href="/">{}</a></p>',
    "<figure><img><figcaption>{}</figcaption></figure>",
    "<table><tr><td>{}</td><td>{}</td></tr></table>",
    "<section><h3>{}</h3><p>{}</p></section>",
)
# Article sections whose id looks like boilerplate, and the classes of real boilerplate embedded in an article.
_SECTIONS = (
    '<section id="legal-basis"><h2>{}</h2><p>{}</p></section>',
    '<div id="social-life"><h3>{}</h3>{}</div>',
)
_INSERT_CLASSES = ("promo", "newsletter", "comments")


def create_synthetic_pages_df(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Create an ``(html, text)`` DataFrame of synthetic pages and their main text."""
    return spark.createDataFrame(
        pa.Table.from_pylist(generate_labelled_pages(n_pages, seed))
    )


def generate_labelled_pages(n_pages: int, seed: int) -> list[dict]:
    """Generate the rows for ``create_synthetic_pages_df``."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(n_pages)]


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(_STYLES)

    def page(self) -> dict:
        if self._chance.random() < 0.03:
            return {"html": self._links(), "text": ""}
        article, lines = self._article()
        top = self._some(
            header=self._site_name(),
            menu=self._links(),
            notice=self._note(),
            ad=self._note(),
        )
        after_article = self._some(
            share=self._links(), comments=self._comments(), related=self._teasers()
        )
        bottom = self._some(
            sidebar=self._teasers(),
            ad=self._note(),
            footer=self._note() + self._links(),
        )
        if self._style != "elements" and self._chance.random() < 0.2:
            article += self._part("comments", self._comments())
        main = self._part("post", article) + after_article
        if self._chance.random() < 0.5:
            main = (
                f"<main>{main}</main>"
                if self._style == "elements"
                else self._part("content", main)
            )
        return {
            "html": f"<html><body>{top}{main}{bottom}</body></html>",
            "text": "\n".join(lines),
        }

    def _article(self) -> tuple[str, list[str]]:
        paragraph, body, lines = self._chance.choice(_PARAGRAPHS), "", []
        for template in [
            paragraph,
            *self._chance.choices(
                [paragraph] * 20 + [*_INSETS], k=self._chance.randint(0, 9)
            ),
        ]:
            max_words = (
                self._chance.choice([8, 60, 120]) if template == paragraph else 12
            )
            texts = [
                self._words(1, max_words) if lines else self._words(20, 120)
                for _ in range(template.count("{}"))
            ]
            body, lines = body + template.format(*texts), lines + texts
            if self._chance.random() < 0.1:
                body += self._part("ad", self._links())
            if self._chance.random() < 0.05:
                body += self._insert()
            if self._chance.random() < 0.03:
                texts = [self._words(1, 4), self._words(10, 120)]
                body, lines = (
                    body + self._chance.choice(_SECTIONS).format(*texts),
                    lines + texts,
                )
        if self._chance.random() < 0.3:
            body = f"<div>{body}</div>"
        if self._chance.random() < 0.15:
            return body, lines
        title = self._words(1, 10)
        if self._style == "elements" and self._chance.random() < 0.2:
            lead = self._words(16, 50)
            byline = self._words(2, 8)
            header = f"<header><h1>{title}</h1><p>{lead}</p><p>{byline}</p></header>"
            return f"<article>{header}{body}</article>", [title, lead, *lines]
        return self._chance.choice(_HEADLINES).format(title) + body, [title, *lines]

    def _insert(self) -> str:
        panel = self._chance.choice([self._links, self._comments, self._note])()
        if self._chance.random() < 0.4:
            return f'<div class="related">{panel}</div>'
        content = self._chance.choice(
            [panel, f"<h3>{self._words(1, 4)}</h3><p>{self._words(10, 60)}</p>"]
        )
        return f'<div class="{self._chance.choice(_INSERT_CLASSES)}">{content}</div>'

    def _part(self, role: str, content: str) -> str:
        if self._style == "table":
            return f"<table><tr><td>{content}</td></tr></table>"
        if self._style == "anonymous" or self._chance.random() < 0.3:
            return f"<div>{content}</div>"
        if self._style == "elements" and role in _ELEMENT_OF:
            return f"<{_ELEMENT_OF[role]}>{content}</{_ELEMENT_OF[role]}>"
        return f'<div class="{role}">{content}</div>'

    def _some(self, **sections: str) -> str:
        return "".join(
            self._part(*section)
            for section in sections.items()
            if self._chance.random() < 0.6
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self._chance.randrange(10**5)}"
            for _ in range(self._chance.randint(min_words, max_words))
        )

    def _site_name(self) -> str:
        return self._chance.choice(
            ["<h1>{}</h1>", "<h2>{}</h2>", '<a href="/">{}</a>', "{}"]
        ).format(self._words(1, 4))

    def _note(self) -> str:
        return self._chance.choice(["<p>{}</p>", "{}"]).format(self._words(3, 30))

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, 4)}</a>'
            for _ in range(self._chance.randint(2, 7))
        ]
        return self._chance.choice(
            [" | ".join(links), f"<ul><li>{'</li><li>'.join(links)}</li></ul>"]
        )

    def _teasers(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>{self._links()}{self._note()}"

    def _comments(self) -> str:
        count = self._chance.randint(1, 6)
        comments = [
            f"<div><b>{self._words(1, 2)}</b><p>{self._words(3, 90)}</p></div>"
            for _ in range(count)
        ]
        return f"<h3>{self._words(1, 2)}</h3>{''.join(comments)}"
