"""Rule-based generator of labelled synthetic pages in common web layouts, filled with random words.

Pages with semantic article markup can be labelled automatically, but they don't cover articles in generic
containers, in layout tables or above long comment threads. The synthetic pages cover those cases.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase
from zlib import crc32

from crosswave.llm.extraction.model import BLOCK_SEPARATOR


class _SyntheticPage:
    """Builder for a random page whose sections use semantic tags, semantic class names or neither."""

    def __init__(self, rng: Random, vocabulary: list[str]):
        self.random, self.vocabulary = rng, vocabulary
        self.naming = rng.choice(["tags", "classes", "none", "none"])
        self.paragraph_tag = "div" if self.chance(0.15) else "p"
        self.in_table = self.chance(0.3 if self.naming == "none" else 0.08)
        self.has_classes = self.chance(0.6)
        self.main_blocks = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_count: int, max_count: int) -> str:
        return " ".join(
            self.random.choices(
                self.vocabulary, k=self.random.randint(min_count, max_count)
            )
        )

    def prose(self) -> str:
        return self.words(
            *self.random.choice([(1, 8), (8, 30), (20, 70), (40, 160)])
        ) + "." * self.chance(0.85)

    def several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def some_of(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def box(self, name: str, inner_html: str) -> str:
        """Build a div with no semantic hint. Some sites still share an opaque class between divs with the same role."""
        return (
            f'<div class="c{crc32(name.encode())}">{inner_html}</div>'
            if self.has_classes
            else f"<div>{inner_html}</div>"
        )

    def part(
        self, tag: str, name: str, inner_html: str, always_named: bool = False
    ) -> str:
        if not always_named and (self.naming == "none" or self.chance(0.04)):
            return self.box(name, inner_html)
        if self.naming == "tags" and tag not in ("div", "section") and self.chance(0.7):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if self.naming == "tags" else "div"
        return f'<{tag} class="{name}">{inner_html}</{tag}>'

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.several(
                lambda: self.link(max_words) + self.random.choice(["", "| "]), 2, 7
            )
        return (
            f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 2, 5)}</ul>"
        )

    def heading(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>"

    def remark(self) -> str:
        text = f"{self.words(3, 40)}. {self.some_of(0.3, self.link)}"
        return f"<p>{text}</p>" if self.chance(0.6) else text

    def offer(self) -> str:
        return f'<a href="/">{self.words(3, 9)}</a> {self.words(0, 4)}'

    def menu(self) -> str:
        return self.part("nav", "menu", self.links())

    def header(self) -> str:
        site_name = self.random.choice(
            [self.link(), f"<h1>{self.link()}</h1>", f"<h1>{self.words(1, 2)}</h1>"]
        )
        return self.part(
            "header",
            "header",
            site_name
            + self.some_of(0.5, lambda: f"<p>{self.words(2, 9)}</p>", self.menu),
        )

    def notice(self) -> str:
        return self.part(
            "div", "notice", self.remark() + "<button>OK</button>" * self.chance(0.6)
        )

    def advert(self) -> str:
        return self.part(
            "aside", "ad", self.remark() if self.chance(0.6) else self.offer()
        )

    def form(self) -> str:
        return f"<form>{self.some_of(0.4, self.heading, self.remark)}<label>{self.words(1, 3)}</label><input></form>"

    def teasers(self) -> str:
        tag = "article" if self.naming == "tags" else "div"
        title_template = self.random.choice(["<h4>{}</h4>", "{}"])
        return self.several(
            lambda: f"<{tag}>{title_template.format(self.link(8))}<p>{self.words(8, 30)}.</p></{tag}>",
            2,
            4,
        )

    def related(self) -> str:
        return self.part(
            "section",
            "related",
            self.heading() + (self.teasers() if self.chance(0.4) else self.links(9)),
        )

    def sidebar(self) -> str:
        widgets = self.some_of(0.5, self.heading, self.remark) + (
            self.teasers() if self.chance(0.25) else self.links(6)
        )
        return self.part(
            "aside", "sidebar", widgets + self.some_of(0.2, self.advert, self.form)
        )

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.naming == "tags" else "div"]
        )
        class_attr = (
            ""
            if self.naming == "none"
            else self.random.choice(["", ' class="comment"'])
        )
        build_author = self.random.choice(
            [self.link, self.offer, self.heading, lambda: self.words(1, 4), str]
        )
        reply_link = self.some_of(0.3, self.link)
        thread = self.several(
            lambda: f"<{tag}{class_attr}>{build_author()}<p>{self.prose()}</p>{reply_link}</{tag}>",
            2,
            7,
        )
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self.part(
            "section",
            "comments",
            self.some_of(0.6, self.heading) + thread + self.some_of(0.2, self.form),
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            "footer",
            self.some_of(0.5, self.links) + self.several(self.remark, 1, 2),
        )

    def main(self, tag: str, text: str, link_density: float = 0) -> str:
        """Record a block of main text and wrap it in an element, optionally rendering a prefix as a link."""
        self.main_blocks.append(text)
        link_end = int(len(text) * link_density)
        class_attr = (
            f' class="c{len(self.main_blocks) > 1:d}"'
            if tag == "div" and self.has_classes
            else ""
        )
        return f'<{tag}{class_attr}><a href="/">{text[:link_end]}</a>{text[link_end:]}</{tag}>'

    def paragraph(self) -> str:
        if self.chance(0.03):
            return self.main("p", self.words(2, 12), self.random.uniform(0.5, 1.2))
        return self.main(
            self.paragraph_tag,
            self.prose(),
            self.random.uniform(0, 0.5) * self.chance(0.25),
        )

    def insert(self) -> str:
        """Build in-article boilerplate, identifiable only by its semantic hint, links or form controls."""
        inner_html = self.random.choice(
            [self.remark, self.remark, self.links, self.related, self.comments]
        )()
        promo = self.part(
            self.random.choice(["aside", "div", "footer", "section"]),
            "promo",
            inner_html,
            always_named=True,
        )
        promo = f'<p class="ad">{self.prose()}</p>' if self.chance(0.15) else promo
        links = self.box(
            "links",
            (
                self.offer()
                if self.chance(0.6)
                else self.some_of(0.6, self.heading) + self.links(8)
            ),
        )
        return self.random.choices(
            [promo, links, self.form()], [1 if self.naming == "none" else 6, 3, 1]
        )[0]

    def passage(self) -> str:
        def build_table_row() -> str:
            return f"<tr>{self.several(lambda: self.main('td', self.words(1, 4)), 2, 3)}</tr>"

        def build_list_item() -> str:
            return self.main("li", self.words(1, 20), 0.3 * self.chance(0.2))

        builders = [
            lambda: self.main("h2", self.words(1, 8)) + self.paragraph(),
            lambda: f"<section>{self.main('h2', self.words(1, 8))}{self.several(self.paragraph, 1, 3)}</section>",
            lambda: f"<ul>{self.several(build_list_item, 2, 4)}</ul>",
            lambda: f"<blockquote>{self.paragraph()}</blockquote>",
            lambda: f"<figure><img>{self.main('figcaption', self.words(2, 14))}</figure>",
            lambda: f"<table>{self.several(build_table_row, 1, 2)}</table>",
            lambda: self.main("span", self.prose()) + "<br><br>",
            self.insert,
            self.insert,
        ]
        return self.paragraph() if self.chance(0.6) else self.random.choice(builders)()

    def title(self, headline: str) -> str:
        tag = self.random.choices(
            ["h1", "h2", "div"], [6, 1, 6 if self.paragraph_tag == "div" else 1]
        )[0]
        return self.main(tag, headline, self.chance(0.05))

    def body(self) -> str:
        """Build the article body, sometimes split across sibling containers with the same markup."""

        def build_chunk() -> str:
            return self.box(
                "chunk", self.several(self.paragraph, 1, max_paragraphs)
            ) + self.some_of(0.2, self.insert)

        if self.chance(0.12):
            max_paragraphs = self.random.choice([1, 4])
            return self.several(build_chunk, 2, 5)
        return self.paragraph() + self.several(
            self.passage, 0, self.random.choice([0, 3, 9])
        )

    def article(self, headline: str | None) -> str:
        header = self.some_of(0.08, self.insert)
        if headline and self.chance(0.85):
            title = self.title(headline)
            header += (
                self.part("header", "entry-header", title)
                if self.chance(0.2)
                else title
            )
        body = (
            self.part("div", "entry-content", self.body())
            if self.chance(0.3)
            else self.body()
        )
        return header + body + self.some_of(0.12, self.insert, self.comments)

    def main_column(self, headline: str, boilerplate_rate: float) -> str:
        """Build the article with optional breadcrumbs and comments. The headline may precede the article element."""
        column = self.some_of(boilerplate_rate / 3, self.menu)
        if self.chance(0.12):
            column += (
                self.box("title", self.title(headline))
                if self.chance(0.6)
                else self.title(headline)
            )
            column += self.part("article", "post", self.article(None))
        elif self.chance(0.96):
            column += self.part("article", "post", self.article(headline))
        column += self.some_of(boilerplate_rate, self.related, self.comments)
        return self.part("main", "content", column) if self.chance(0.5) else column

    def bare_page(self) -> str:
        """Build a page with no article element or headline."""
        text = (
            self.main("span", self.prose())
            if self.chance(0.3)
            else self.several(self.paragraph, 1, 4)
        )
        return (
            self.some_of(0.3, self.menu)
            + text
            + self.some_of(0.3, lambda: f"<footer>{self.remark()}</footer>")
        )

    def frame(self, header: str, columns: list[str], footer: str) -> str:
        """Arrange the page sections in a layout table or in optional wrapper elements."""
        if self.in_table:
            rows = (
                "".join(f"<td>{cell}</td>" for cell in row)
                for row in ([header], columns, [footer])
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        inner = self.random.choices(
            ["{}", "<div>{}</div>", '<div class="has-sidebar">{}</div>'], [2, 2, 1]
        )[0]
        outer = self.random.choices(
            ["{}", "<div>{}</div>", "<form><input>{}</form>"], [12, 6, 1]
        )[0]
        return outer.format(header + inner.format("".join(columns)) + footer)

    def page(self) -> str:
        if self.chance(0.06):
            return self.bare_page()
        headline = self.words(1, 12)
        boilerplate_rate = self.random.choice([0.1, 0.5, 0.5, 0.8])
        title = self.random.choice(
            [headline, f"{headline} | {self.words(1, 2)}", self.words(0, 4)]
        )
        is_unwrapped = self.chance(
            0.5 if self.in_table else 0.1 * (self.naming != "none")
        )
        content = (
            self.article(headline)
            if is_unwrapped
            else self.main_column(headline, boilerplate_rate)
        )
        columns = [
            self.some_of(boilerplate_rate / 3, self.sidebar, self.menu),
            content,
            self.some_of(boilerplate_rate, self.sidebar),
        ]
        header = self.some_of(boilerplate_rate / 2, self.notice) + self.some_of(
            boilerplate_rate, self.header, self.menu, self.advert
        )
        footer = self.some_of(
            boilerplate_rate / 3, self.advert, self.form, self.notice
        ) + self.some_of(0.8, self.footer)
        footer = self.remark() if self.in_table and self.chance(0.4) else footer
        return f"<title>{title}</title>{self.frame(header, columns, footer)}"


def generate_layout_examples(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs. The output is deterministic for a given seed."""
    rng = Random(seed)
    vocabulary = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(5000)
    ]
    for _ in range(count):
        builder = _SyntheticPage(rng, vocabulary)
        html = builder.page()
        yield html, BLOCK_SEPARATOR.join(builder.main_blocks)
