"""A small dataset of synthetic pages with known article text, used to train the default main-text classifier.

The same page components are rendered in four layouts: semantic tags, descriptive class names, plain divs and flat.
The flat layout is the hardest, so it is generated twice as often. Words are random filler, as no feature uses them.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

_LAYOUTS = ("semantic", "named", "boxed", "flat", "flat")


def generate_labelled_pages(
    num_pages: int = 800, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic pages as ``(html, main_text)`` pairs."""
    rng = Random(seed)
    return [
        _PageGenerator(rng, _LAYOUTS[page_index % len(_LAYOUTS)]).write()
        for page_index in range(num_pages)
    ]


class _PageGenerator:
    def __init__(self, rng: Random, layout: str) -> None:
        self._random, self._layout = rng, layout
        self._is_marked = layout in ("semantic", "named")
        self._article: list[str] = []

    def write(self) -> tuple[str, str]:
        headline = self._kept("h1", 2, 12) if self._random.random() < 0.85 else ""
        if self._random.random() < 0.2:
            article_html = headline + self._part("article", "post", self._story(""))
        else:
            article_html = self._part("article", "post", self._story(headline))
        leading_sections = self._some(
            self._notice, self._masthead, self._menu, self._advert, self._sidebar
        )
        comment_sections = (
            self._some(self._comments, self._form) if self._layout != "flat" else []
        )
        trailing_sections = self._some(self._sidebar, self._advert, self._footer)
        return (
            f"<html><body>{''.join([*leading_sections, article_html, *comment_sections, *trailing_sections])}</body></html>",
            "\n".join(self._article),
        )

    def _story(self, headline: str) -> str:
        if headline and self._is_marked and self._random.random() < 0.4:
            headline = self._part(
                "header", "post-header", f"{headline}<div>{self._words(2, 7)}</div>"
            )
        boilerplate_builders = [
            self._advert,
            self._form,
            self._comments,
            self._sidebar,
            self._promotion,
        ]
        builder_weights = {
            lambda: self._kept("p", 15, 130): 12,
            lambda: self._kept("p", 1, 14): 3,
            lambda: self._kept(self._random.choice(["h2", "h3"]), 1, 8)
            + self._kept("p", 15, 90): 2,
            lambda: self._kept(
                self._random.choice(["blockquote", "pre", "div"]), 20, 70
            ): 2,
            lambda: f"<ul>{''.join(self._kept('li', 1, 14) for _ in range(3))}</ul>": 1,
            lambda: f"<table><tr>{''.join(self._kept('td', 1, 5) for _ in range(3))}</table>": self._is_marked,
            lambda: self._random.choice(boilerplate_builders)(): 3 * self._is_marked,
            lambda: f"<div>{self._words(0, 1)} {self._links(' ')}</div>": 0.5,
            lambda: f"<ul><li>{self._links('<li>')}</ul>": 0.5,
        }
        builders = self._random.choices(
            list(builder_weights),
            builder_weights.values(),
            k=self._random.randint(0, 9),
        )
        return "".join(
            [headline, self._kept("p", 5, 100), *(build() for build in builders)]
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block, possibly containing a link, and record its content as main text."""
        self._article.append(text := self._words(min_words, max_words))
        words = text.split()
        num_link_words = self._random.randint(0, min(len(words) * 2 // 3, 8)) * (
            self._random.random() < 0.3
        )
        return f'<{tag}><a href="/">{" ".join(words[:num_link_words])}</a> {" ".join(words[num_link_words:])}</{tag}>'

    def _masthead(self) -> str:
        templates = ["{}", '<h1><a href="/">{}</a></h1>'] + [
            "<h1>{}</h1>"
        ] * self._is_marked
        return self._part(
            "header",
            "masthead",
            self._random.choice(templates).format(self._words(1, 4)),
        )

    def _footer(self) -> str:
        lines = [self._links(" | "), f"&copy; {self._words(2, 12)}"]
        return self._part(
            "footer",
            "footer",
            "<br>".join(self._random.sample(lines, self._random.randint(1, 2))),
        )

    def _menu(self) -> str:
        entries = self._random.choice(
            [f"<ul><li>{self._links('<li>')}</ul>", self._links(" | ")]
        )
        return self._part("nav", "menu", entries)

    def _notice(self) -> str:
        return self._part(
            "div",
            "cookie-notice",
            f'{self._words(6, 18)} <a href="/">{self._words(1, 3)}</a>',
        )

    def _advert(self) -> str:
        return self._part("div", "advert", self._words(3, 16))

    def _promotion(self) -> str:
        return self._part(
            "aside",
            "promo",
            self._random.choice(["{}", "<p>{}</p>"]).format(self._words(10, 130)),
        )

    def _sidebar(self) -> str:
        about_html = f"<p>{self._words(8, 130)}</p>" * (self._layout != "flat")
        return self._part(
            "aside",
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3><ul><li>{self._links('<li>')}</ul>{about_html}",
        )

    def _form(self) -> str:
        return f"<form><p>{self._words(4, 25)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _comments(self) -> str:
        comments = (
            f"<div><b>{self._words(1, 3)}</b><p>{self._words(4, 160)}</p></div>"
            for _ in range(2)
        )
        return self._part("div", "comments", "".join(comments))

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._layout == "semantic" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        if self._layout == "flat" and tag == "article":
            return inner_html
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._is_marked
            else f"<div>{inner_html}</div>"
        )

    def _some(self, *builders: Callable[[], str]) -> list[str]:
        return [build() for build in builders if self._random.random() < 0.5]

    def _links(self, separator: str) -> str:
        return separator.join(
            f'<a href="/">{self._words(1, 5)}</a>'
            for _ in range(self._random.randint(2, 6))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self._random.getrandbits(24)}"
            for _ in range(self._random.randint(min_words, max_words))
        )
