"""Generate a small synthetic training set for the block classifier, for users without their own labelled pages.

Pages are assembled from typical web page sections in three markup styles: semantic tags, descriptive class names
and plain markup. The classifier does not use the words themselves, so the text is a placeholder. Articles use
`ARTICLE_WORD` and boilerplate uses `OTHER_WORD`, which determines each block's label.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from visitprint.llm.html_blocks import split_blocks
from visitprint.operators.frames import create_small_dataframe

LABELLED_SCHEMA = "html string, main_blocks array<string>"
ARTICLE_WORD, OTHER_WORD = "story", "frame"
MARKUP_STYLES = ("semantic", "named", "plain")

# Semantic tag for each section. The section name is also used as its CSS class name.
SECTION_TAGS = {
    "header": "header",
    "menu": "nav",
    "notice": "div",
    "advert": "div",
    "article": "article",
    "share": "div",
    "sidebar": "aside",
    "comments": "section",
    "newsletter": "form",
    "footer": "footer",
}
# Hard cases: boilerplate-like names on elements containing article content, and names that carry no signal.
MISLEADING_CLASS_NAMES = (
    "sidebar-right",
    "content-sidebar-wrap",
    "social",
    "legal",
    "search",
)
NON_ENGLISH_CLASS_NAMES = ("reacties", "komentarze", "commenti")


def generate_starter_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate `n_pages` labelled pages with columns `html` and `main_blocks` (the text of each article block)."""
    pages = (
        PageGenerator(
            Random(f"{seed}:{i}"), MARKUP_STYLES[i % len(MARKUP_STYLES)]
        ).page()
        for i in range(n_pages)
    )
    rows = (
        (
            html,
            [block.text for block in split_blocks(html) if ARTICLE_WORD in block.text],
        )
        for html in pages
    )
    return create_small_dataframe(spark, rows, LABELLED_SCHEMA)


class PageGenerator:
    """Generates a synthetic HTML page. Some sections randomly use plain markup regardless of the page's style."""

    def __init__(self, rng: Random, style: str):
        self.random = rng
        self.style = style

    def page(self) -> str:
        site_name = f"<h1>{self._text(1, 3)}</h1>" if self.style == "semantic" else ""
        top_sections = {
            "header": f"{site_name}<p>{self._links(1, 1, 3)} {self._text(0, 8)}</p>",
            "menu": self._list(3, 8, 1, 2),
            "notice": f"<p>{self._text(10, 45)} {self._links(self.random.randint(0, 1), 1, 3)}</p>",
            "advert": self._text(3, 25),
        }
        bottom_sections = {
            "newsletter": f"<p>{self._text(4, 20)}</p><label>{self._text(1, 3)}</label><input><button>go</button>",
            "comments": self._comments(),
            "sidebar": f"<h3>{self._text(1, 3)}</h3>{self._list(2, 6, 2, 9)}<p>{self._text(0, 40)}</p>",
            "footer": f"<p>{self._text(3, 30)}</p><p>{self._links(self.random.randint(0, 4), 1, 2)}</p>",
        }
        content = self._part("article", self._article()) + self._some(bottom_sections)
        if self.random.random() < 0.3:
            content = f"<main>{content}</main>"
        if self.random.random() < 0.2:
            content = f'<div class="{self.random.choice(MISLEADING_CLASS_NAMES)}">{content}</div>'
        return f"<html><body>{self._some(top_sections)}{content}</body></html>"

    def _article(self) -> str:
        title = (
            f"<h1>{self._text(1, 12, ARTICLE_WORD)}</h1>"
            if self.random.random() < 0.85
            else ""
        )
        max_words = self.random.choice((4, 40, 150, 150, 150))
        body = self._paragraph(max_words) + self._repeat(
            0, 10, lambda: self._passage(max_words)
        )
        comments_id = self.random.choice(("comments", *NON_ENGLISH_CLASS_NAMES))
        comments = (
            f'<div id="{comments_id}">{self._comments()}</div>'
            if self.random.random() < 0.3
            else ""
        )
        return (
            title
            + (f"<div>{body}</div>" if self.random.random() < 0.3 else body)
            + comments
        )

    def _passage(self, max_words: int) -> str:
        section = f"<h2>{self._text(1, 3, ARTICLE_WORD)}</h2><p>{self._text(65, 150, ARTICLE_WORD)}</p>"
        fragment_weights = {
            self._paragraph(max_words): 12,
            f"<h2>{self._text(1, 8, ARTICLE_WORD)}</h2>": 1,
            f"<h3>{self._text(1, 8, ARTICLE_WORD)}</h3>": 1,
            f"<ul>{self._repeat(2, 4, lambda: f'<li>{self._text(1, 12, ARTICLE_WORD)}</li>')}</ul>": 1,
            f"<p>{self._text(2, 6, ARTICLE_WORD)} {self._links(1, 1, 4, ARTICLE_WORD)}</p>": 1,
            self._part("share", f"{self._text(0, 1)} {self._links(3, 1, 3)}"): 1,
            f'<div class="advert">{self._text(3, 60)}</div>': 1,
            f"<form><p>{self._text(4, 20)}</p><input></form>": 0.5,
            f"<aside>{self._text(5, 60)}</aside>": 0.5,
            f'<section id="{self.random.choice(MISLEADING_CLASS_NAMES)}">{section}</section>': 0.5,
        }
        return self.random.choices(
            list(fragment_weights), list(fragment_weights.values())
        )[0]

    def _paragraph(self, max_words: int) -> str:
        link = self._links(self.random.random() < 0.25, 1, 2, ARTICLE_WORD)
        return f"<p>{self._text(1, max_words, ARTICLE_WORD)} {link}</p>"

    def _comments(self) -> str:
        return self._repeat(
            0, 1, lambda: f"<h3>{self._text(1, 2)}</h3>"
        ) + self._repeat(1, 5, self._comment)

    def _comment(self) -> str:
        return f"<div><p>{self._links(1, 1, 2)} {self._text(1, 4)}</p><p>{self._text(3, 60)}</p></div>"

    def _some(self, sections: dict[str, str]) -> str:
        return "".join(
            self._part(name, content)
            for name, content in sections.items()
            if self.random.random() < 0.7
        )

    def _part(self, name: str, content: str) -> str:
        style = self.style if self.random.random() < 0.85 else "plain"
        tag = (
            SECTION_TAGS[name] if style == "semantic" or name == "newsletter" else "div"
        )
        return (
            f"<{tag}>{content}</{tag}>"
            if style == "plain"
            else f'<{tag} class="{name}">{content}</{tag}>'
        )

    def _list(
        self, min_items: int, max_items: int, min_words: int, max_words: int
    ) -> str:
        return f"<ul>{self._repeat(min_items, max_items, lambda: f'<li>{self._links(1, min_words, max_words)}</li>')}</ul>"

    def _links(
        self, count: int, min_words: int, max_words: int, word: str = OTHER_WORD
    ) -> str:
        return " ".join(
            f'<a href="/">{self._text(min_words, max_words, word)}</a>'
            for _ in range(count)
        )

    def _text(self, min_words: int, max_words: int, word: str = OTHER_WORD) -> str:
        return " ".join([word] * self.random.randint(min_words, max_words))

    def _repeat(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )
