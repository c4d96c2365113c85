"""Generate synthetic HTML training pages with known main text.

Crawled pages are unlabelled, and those with explicit article markup are the easy cases. Synthetic
pages cover the other layouts: descriptive class names, uninformative class names, tables, and no
hints at all. Placeholder text is sufficient because no feature depends on vocabulary.
"""

import random

from tripclock.llm.html.dom import HINT_KEYWORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


class _PageGenerator:
    """Generates one random page. Article words repeat the letter "a"; all others repeat "x"."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic = self._random.choice([0, 0, 0.5, 1, 1])
        self._named = self._random.choice([0, 0, 0.5, 0.9, 1, 1])
        self._has_article = self._named < 1 or self._chance(0.88)
        self._clutter = self._random.choice([0.4, 1, 1, 1])
        self._paragraph_tag = self._random.choice(["p"] * 8 + ["div", "br"])
        self._usual_words = self._random.choice([6, 20, 35, 35, 60, 120])
        self.lines: list[str] = []

    def page(self) -> str:
        """Generate the full document. A few pages contain only an article, and a few have none."""
        if self._chance(0.03):
            return (
                self._article()
                if self._chance(0.5)
                else self._several(self._paragraph, 4)
            )
        top = self._some((0.6, self._header), (0.7, self._menu), (0.3, self._notice))
        top += self._some((0.4, self._advert))
        main_column = self._some((0.2, self._menu), (0.1, self._advert))
        main_column += self._article() if self._has_article else ""
        main_column += self._some(
            (0.3, self._links), (0.2, self._advert), (0.15, self._form)
        )
        main_column += self._some((0.5, self._comments), (0.1, self._teasers))
        if self._chance(0.5):
            main_column = self._box("content", main_column, tag="main")
        columns = [
            self._some((0.25, self._sidebar)),
            main_column,
            self._some((0.45, self._sidebar)),
        ]
        middle = "".join(columns)
        if self._chance(0.12):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        elif self._chance(0.4):
            middle = self._wrapper(middle)
        bottom = self._some(
            (0.15, self._advert), (0.9, self._footer), (0.25, self._notice)
        )
        body = top + middle + bottom
        return self._wrapper(body) if self._chance(0.3) else body

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *parts: tuple) -> str:
        selected = [
            builder
            for probability, builder in parts
            if self._chance(probability * self._clutter)
        ]
        return "".join(
            builder() for builder in self._random.sample(selected, len(selected))
        )

    def _several(self, builder, max_count: int) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _words(self, typical_words: float, letter: str = "x") -> str:
        count = 1 + int(typical_words * self._random.lognormvariate(-0.4, 0.8))
        return " ".join([letter * self._random.randint(3, 8)] * count)

    def _name(self, role: str) -> str:
        return f' class="{self._random.choice(HINT_KEYWORDS[role].split())}"'

    def _stray_name(self, probability: float) -> str:
        """Randomly emit a misleading class, mimicking hints in anchors derived from headings."""
        return (
            self._name(self._random.choice(list(HINT_KEYWORDS)))
            if self._chance(probability)
            else ""
        )

    def _box(
        self,
        role: str,
        inner_html: str,
        *,
        tag: str | None = None,
        marked: bool = False,
    ) -> str:
        """Build an element whose tag or class may indicate its role; ``marked`` guarantees it."""
        tag = tag or _SEMANTIC_TAGS.get(role)
        tag = tag if tag and self._chance(self._semantic) else "div"
        has_class = self._chance(self._named) or (
            marked and tag not in ("nav", "aside", "footer")
        )
        return f"<{tag}{self._name(role) if has_class else ''}>{inner_html}</{tag}>"

    def _wrapper(self, inner_html: str) -> str:
        """Wrap the article in a container that sometimes has a boilerplate tag or class."""
        if self._chance(0.06):
            return f"<form><input>{inner_html}</form>"
        role = self._random.choice(
            ["content", "content", "sidebar", "navigation", "advert"]
        )
        return f"<div{self._name(role) if self._chance(self._named / 3) else ''}>{inner_html}</div>"

    def _line(self, typical_words: float) -> str:
        text = self._words(typical_words, "a")
        link = self._words(2, "a") if typical_words > 5 and self._chance(0.2) else ""
        self.lines.append(f"{text} {link}".strip())
        return f'{text} <a href="/">{link}</a>' if link else self._emphasis(text)

    def _emphasis(self, text: str) -> str:
        return f"<b>{text}</b>" if self._chance(0.2) else text

    def _paragraph(self) -> str:
        line = self._line(2 if self._chance(0.12) else self._usual_words)
        tag = self._paragraph_tag
        if tag == "br":
            return f"{line}<br>"
        return f"<{tag}>{line}{'<br>' if self._chance(0.1) else ''}</{tag}>"

    def _article_heading(self, level: int = 2) -> str:
        line = self._line(5)
        line = f'<a href="#">{line}</a>' if self._chance(0.08) else line
        return f"<h{level}{self._stray_name(0.25)}>{line}</h{level}>"

    def _section(self) -> str:
        intro = self._article_heading() + self._paragraph()
        return f"<section>{intro}{self._several(self._article_block, 3)}</section>"

    def _question(self) -> str:
        return (
            f"<details><summary>{self._line(6)}</summary>{self._paragraph()}</details>"
        )

    def _code(self) -> str:
        depth = self._random.randint(0, 2)
        line = self._line(self._random.choice([3, 25]))
        return f"{'<div>' * depth}<pre>{line}</pre>{'</div>' * depth}"

    def _article_block(self) -> str:
        def build_row() -> str:
            return f"<tr><td>{self._line(2)}</td><td>{self._line(4)}</td></tr>"

        def build_item() -> str:
            return f"<li>{self._line(self._random.choice([5, self._usual_words]))}</li>"

        choices = [
            (78, self._paragraph),
            (9, lambda: self._article_heading() + self._paragraph()),
            (3, self._section),
            (4, lambda: f"<ul>{self._several(build_item, 5)}</ul>"),
            (
                2,
                lambda: f"<blockquote>{self._several(self._paragraph, 2)}</blockquote>",
            ),
            (4, self._code),
            (1, lambda: self._several(self._question, 4)),
            (1, lambda: f"<table>{self._several(build_row, 4)}</table>"),
            (
                1,
                lambda: f"<figure><img><figcaption>{self._line(8)}</figcaption></figure>",
            ),
            (8, self._insert),
        ]
        weights, builders = zip(*choices)
        return self._random.choices(builders, weights)[0]()

    def _insert(self) -> str:
        """Generate in-article boilerplate that is identifiable only by its markup or links."""
        role = self._random.choice(["advert", "advert", "sidebar", "notice"])
        return self._random.choice(
            [
                lambda: self._box(role, self._blurb(20), marked=True),
                lambda: self._box(role, self._blurb(20), marked=True),
                lambda: f"<p{self._name(role)}>{self._words(15)}</p>",
                self._links,
                self._form,
            ]
        )()

    def _article(self) -> str:
        level = self._random.choice([1] * 9 + [2])
        title = self._article_heading(level) if self._chance(0.93) else ""
        if title and self._chance(0.3):
            byline = f"<p>{self._words(4)}</p>" if self._chance(0.5) else ""
            title = self._box("header", title + byline, marked=True)
        if self._chance(0.15):
            body = self._several(
                lambda: f"<div>{self._several(self._article_block, 5)}</div>", 4
            )
        elif self._chance(0.08):
            body = self._several(self._section, 5)
        elif self._chance(0.05):
            body = self._several(
                lambda: f"<div><div>{self._paragraph()}</div></div>", 8
            )
        else:
            body = self._several(
                self._article_block, self._random.choice([1, 3, 8, 16])
            )
        body += self._paragraph() if len(self.lines) < 2 else ""
        if self._chance(0.3):
            body = self._box("content", body, tag="div")
        body += self._some(
            (0.1, lambda: self._box("footer", self._blurb(8), marked=True)),
            (0.12, lambda: self._comments(marked=True)),
        )
        if self._chance(0.08):
            return title + self._box("content", body)
        if title and self._semantic and self._chance(0.2):
            return f"<article{self._stray_name(1)}>{title}{body}</article>"
        return self._box("content", title + body)

    def _link(self, typical_words: float = 1) -> str:
        return f'<a href="/">{self._words(typical_words)}</a> '

    def _link_list(self, typical_words: float) -> str:
        if self._chance(0.35):
            return self._several(lambda: self._link(typical_words), 7)
        return f"<ul>{self._several(lambda: f'<li>{self._link(typical_words)}</li>', 5)}</ul>"

    def _heading(self) -> str:
        level = self._random.choice([1, 2, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3])
        return f"<h{level}>{self._words(3)}</h{level}>" if self._chance(0.6) else ""

    def _blurb(self, typical_words: float) -> str:
        text = self._emphasis(self._words(typical_words)) + (
            f" {self._link()}" * self._chance(0.35)
        )
        return f"<p>{text}</p>" if self._chance(0.55) else text

    def _menu(self) -> str:
        return self._box("navigation", self._link_list(1))

    def _links(self) -> str:
        return self._box("sidebar", self._heading() + self._link_list(6))

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1", "h2"])
        site_name = (
            f"<{tag}>{self._link(2) if self._chance(0.6) else self._words(2)}</{tag}>"
        )
        extras = self._some(
            (0.3, lambda: self._blurb(8)), (0.5, self._menu), (0.2, self._form)
        )
        return self._box("header", site_name + extras)

    def _small_print(self, role: str) -> str:
        """Generate article-like boilerplate, which may be longer than the article itself."""
        paragraphs = self._several(lambda: f"<p>{self._words(120)}</p>", 8)
        return self._box(role, self._heading() + paragraphs, marked=True)

    def _teasers(self) -> str:
        tag = "article" if self._chance(self._semantic) else "div"

        def build_card() -> str:
            return f"<{tag}><h3>{self._link(6)}</h3>{self._blurb(25)}</{tag}>"

        return self._box("sidebar", self._heading() + self._several(build_card, 5))

    def _footer(self) -> str:
        if self._chance(0.04):
            return self._small_print("footer")
        text = self._several(lambda: self._blurb(self._random.choice([8, 12, 40])), 2)
        return self._box("footer", self._some((0.4, lambda: self._link_list(1))) + text)

    def _notice(self) -> str:
        if self._chance(0.12):
            return self._small_print("notice")
        text = self._some((0.4, self._heading)) + self._blurb(25)
        return self._box("notice", text + "<button></button>" * self._chance(0.6))

    def _advert(self) -> str:
        return self._box(
            "advert", self._link(8) if self._chance(0.3) else self._blurb(12)
        )

    def _form(self) -> str:
        return (
            f"<form>{self._heading()}{self._blurb(10)}<input><button></button></form>"
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            text = self._link_list(5) if self._chance(0.6) else self._blurb(35)
            return self._random.choice(["{}", "<div>{}</div>"]).format(
                self._heading() + text
            )

        if self._chance(0.1):
            return self._small_print("sidebar")
        return self._box("sidebar", self._several(build_widget, 3))

    def _comments(self, marked: bool = False) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        class_attr = self._name("comment") if self._chance(0.7 * self._named) else ""
        author_template = self._random.choice(
            ["", "<b>{}</b>", "<p>{}</p>", "<div><a href=/x>{}</a></div>"]
        )
        text_template = self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "{}", "<div><p>{}</p></div>"]
        )
        text_template = (
            f"<div{self._name('content')}>{text_template}</div>"
            if class_attr and self._chance(0.3)
            else text_template
        )
        reply_link = self._link() if self._chance(0.3) else ""

        def build_comment() -> str:
            body = author_template.format(self._words(2)) + text_template.format(
                self._words(35)
            )
            return f"<{tag}{class_attr}>{body}{reply_link}</{tag}>"

        thread = self._several(build_comment, 6)
        thread = self._heading() + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        return self._box(
            "comment", thread + self._some((0.3, self._form)), marked=marked
        )


def compose_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page. Deterministic for a given seed."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.lines)
