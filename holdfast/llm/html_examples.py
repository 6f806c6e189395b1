"""Generate training examples for the block labeller without manual annotation.

Crawled pages whose markup identifies the article are labelled from that markup. To help the model
generalize to other pages, crawled text is also inserted into random synthetic layouts, whose
sections are marked by semantic tags, by class names, or not at all.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Sequence
from itertools import compress

from holdfast.llm.html_blocks import (
    ALL_CUES_MASK,
    CUES,
    Block,
    Element,
    cue_bit,
    extract_leaf_blocks,
    tag_bit,
)

Example = tuple[list[Block], list[bool]]

# Sentinel prepended to article text in synthetic pages and stripped after parsing.
_LABEL_MARKER = "\ue000"
_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def label_by_markup(blocks: list[Block]) -> Example | None:
    """Label blocks inside an ``article`` element as content unless they have a boilerplate cue.

    Teasers and comments may also use ``article``, so return None unless the content blocks all
    belong to exactly one such element.
    """
    boilerplate_mask = ALL_CUES_MASK & ~cue_bit("content")
    h1_bit = tag_bit("h1")

    def is_content(path: int) -> bool:
        allowed_cues = cue_bit("header") if path & h1_bit else 0
        return (
            bool(path & tag_bit("article"))
            and not path & boilerplate_mask & ~allowed_cues
        )

    labels = [is_content(block.element.path) for block in blocks]
    articles = {
        _find_enclosing_article(block.element) for block in compress(blocks, labels)
    }
    return (blocks, labels) if len(articles) == 1 else None


def _find_enclosing_article(element: Element) -> Element:
    while element.tag != "article":
        element = element.parent
    return element


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int
) -> list[Example]:
    """Generate ``count`` labelled random layouts from ``texts``, adding random words if needed."""
    rng = random.Random(seed)
    words = " ".join(texts).replace(_LABEL_MARKER, "").split()
    while len(words) < 1000:
        words.append("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))))
    examples = []
    for _ in range(count):
        blocks = extract_leaf_blocks(_PageGenerator(words, rng).page())
        labels = [_LABEL_MARKER in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_LABEL_MARKER, "")
        examples.append((blocks, labels))
    return examples


class _PageGenerator:
    """Generates one synthetic page, using randomly chosen markup conventions throughout."""

    def __init__(self, words: list[str], rng: random.Random):
        self._words, self._rng = words, rng
        self._semantic = rng.choice((0, 0, 0.6, 1))
        self._named = rng.choice((0, 0.6, 1))
        self._paragraph = rng.choice(("p", "p", "p", "p", "div"))

    def page(self) -> str:
        main_column = self._article() + self._some(
            0.35, self._sidebar, self._comments, self._form
        )
        if self._chance(0.5):
            main_column = self._part(
                "content", self._some(0.2, self._menu) + main_column, "main"
            )
        columns = [
            main_column,
            self._some(0.5, self._sidebar),
            self._some(0.25, self._advert),
        ]
        self._rng.shuffle(columns)
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        body = (
            self._some(0.55, self._notice, self._header, self._menu, self._advert)
            + self._wrapped("".join(columns))
            + self._some(0.85, self._footer)
            + self._some(0.2, self._notice)
        )
        # Some sites wrap the page in an element with a misleading name, such as "with-sidebar".
        if self._chance(0.12):
            return self._part(
                self._rng.choice(("sidebar", "form", "header", "menu")), body, "div"
            )
        return self._wrapped(body)

    def _article(self) -> str:
        rng = self._rng
        level = rng.choice((1, 1, 1, 2))
        title = (
            f"<h{level}>{_LABEL_MARKER}{self._text(2, 14)}</h{level}>"
            if self._chance(0.9)
            else ""
        )
        body = "".join(self._passage() for _ in range(self._between(1, 24)))
        boilerplate_builders = (
            self._sidebar,
            self._menu,
            self._footer,
            self._comments,
            self._form,
        )
        body += self._some(0.08, *boilerplate_builders)
        if self._chance(0.3):
            body = self._part("content", body, "div")
        if self._chance(0.2):
            title = self._part("header", title)
        if self._chance(0.1):
            return title + self._part("content", body)
        return self._part("content", title + body)

    def _passage(self) -> str:
        random_value = self._rng.random()
        tag = self._paragraph
        if random_value < 0.05:
            items = (
                f"<li>{_LABEL_MARKER}{self._text(1, 25)}</li>"
                for _ in range(self._between(2, 6))
            )
            tag = self._rng.choice(("ul", "ol"))
            return f"<{tag}>{''.join(items)}</{tag}>"
        if random_value < 0.07:
            cells = (
                f"<td>{_LABEL_MARKER}{self._text(1, 8)}</td>"
                for _ in range(self._between(2, 8))
            )
            return f"<table><tr>{''.join(cells)}</tr></table>"
        if random_value < 0.15:
            tag = self._rng.choice(("h2", "h3", "h4"))
            subsection = (
                f"<{tag}>{_LABEL_MARKER}{self._text(1, 10)}</{tag}>{self._passage()}"
            )
            return (
                f"<section>{subsection}{self._passage()}</section>"
                if random_value < 0.1
                else subsection
            )
        if random_value < 0.2:
            tag = self._rng.choice(("blockquote", "pre"))
        text = self._text(1, 20) if self._chance(0.2) else self._text(10, 300)
        if self._chance(0.2):
            text += f" {self._link()} {self._text(3, 30)}"
        inline_ad = self._advert(named=True) if self._chance(0.05) else ""
        return f"<{tag}>{_LABEL_MARKER}{text}</{tag}>{inline_ad}"

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _header(self) -> str:
        tag = self._rng.choice(("h1", "div", "p"))
        site_name = self._link() if self._chance(0.5) else self._text(1, 4)
        subheader = self._some(0.5, self._note, self._menu)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{subheader}")

    def _footer(self) -> str:
        copyright_notice = f"<p>{'&copy; ' * self._chance(0.6)}{self._text(3, 25)}</p>"
        return self._part(
            "footer", self._some(0.4, self._note, self._menu) + copyright_notice
        )

    def _sidebar(self) -> str:
        widgets = (
            self._heading() + (self._links(10) if self._chance(0.6) else self._teaser())
            for _ in range(self._between(1, 3))
        )
        return self._part("sidebar", "".join(map(self._wrapped, widgets)))

    def _notice(self) -> str:
        return self._part(
            "notice", self._note() + self._some(0.4, self._button, self._link)
        )

    def _advert(self, named: bool = False) -> str:
        content = self._rng.choice((self._note, self._teaser, self._link))()
        return self._part("advert", content, named=named)

    def _form(self) -> str:
        fields = (
            f"{self._some(0.5, self._note)}<label>{self._text(1, 4)}</label><input>"
        )
        return self._part("form", f"<form>{fields}{self._button()}</form>", "div")

    def _comments(self) -> str:
        tag = self._rng.choice(("div", "div", "li", "article"))
        show_author = self._chance(0.7)

        def build_comment() -> str:
            author = (
                f"<div>{self._link() if self._chance(0.4) else self._text(1, 4)}</div>"
            )
            text = "".join(
                f"<p>{self._text(4, 120)}</p>" for _ in range(self._between(1, 2))
            )
            text = self._part("content", text, "div") if self._chance(0.2) else text
            return self._part("comment", author * show_author + text, tag)

        thread = "".join(build_comment() for _ in range(self._between(1, 6)))
        return self._part("comment", self._some(0.7, self._heading) + thread, "section")

    def _part(
        self, cue: str, content: str, tag: str | None = None, named: bool = False
    ) -> str:
        tag = tag or _SEMANTIC_TAGS.get(cue, "div")
        tag = tag if self._chance(self._semantic) else "div"
        class_names = [self._noise() for _ in range(self._rng.choice((0, 0, 1, 2)))]
        if named or self._chance(self._named):
            class_names += [CUES[cue].split()[0]] + ["content"] * self._chance(0.1)
        return f'<{tag} class="{" ".join(class_names)}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return (
            f'<div class="{self._noise()}">{content}</div>'
            if self._chance(0.4)
            else content
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._between(2, 8))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _link(self, max_words: int = 4) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _teaser(self) -> str:
        return self._some(0.6, lambda: f"<div>{self._link(10)}</div>") + self._note(60)

    def _heading(self) -> str:
        level = self._rng.randint(2, 4)
        return f"<h{level}>{self._text(1, 4)}</h{level}>"

    def _button(self) -> str:
        return f"<button>{self._text(1, 2)}</button>"

    def _note(self, max_words: int = 40) -> str:
        text = self._text(3, max_words)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _text(self, least: int, most: int) -> str:
        n_words = self._between(least, most)
        start = self._rng.randrange(len(self._words) - n_words)
        text = html.escape(" ".join(self._words[start : start + n_words]))
        return text + "." * self._chance(0.75 if most >= 20 else 0.1)

    def _noise(self) -> str:
        return "x" + self._rng.choice(string.ascii_lowercase)

    def _some(self, probability: float, *builders) -> str:
        """Call each builder with the given probability and join the results in random order."""
        selected = [builder for builder in builders if self._chance(probability)]
        return "".join(
            builder() for builder in self._rng.sample(selected, len(selected))
        )

    def _between(self, least: int, most: int) -> int:
        """Sample an integer in ``[least, most]`` from a log-uniform distribution."""
        return round(least * (most / least) ** self._rng.random())

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
