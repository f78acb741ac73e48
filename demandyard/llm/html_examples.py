"""Synthetic labelled training data for the default block classifier.

Each page surrounds an article with typical site boilerplate, in one of four markup styles ranging from semantic
tags to no structure at all. The text is filler because the classifier does not use its vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

_FILLER_WORDS = "the harbour board met on a wet morning and agreed to mend both piers before winter storms return".split()
# Boilerplate phrases that can also appear in article text.
_DISTRACTOR_PHRASES = ("all rights reserved", "newsletter", "privacy policy")
_MARKUP_STYLES = ("tags", "classes", "bare", "flat")


def generate_example_pages(count: int = 400, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, with one block per line in the main text."""
    rng = Random(seed)
    return [
        _PageGenerator(rng, _MARKUP_STYLES[index % len(_MARKUP_STYLES)]).write()
        for index in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: Random, style: str) -> None:
        self._random = rng
        self._style = style
        self._main_text: list[str] = []

    def write(self) -> tuple[str, str]:
        above = self._some(
            self._cookie_notice,
            self._masthead,
            self._menu,
            self._breadcrumbs,
            self._advert,
        )
        extras = [
            self._link_list,
            self._comments,
            self._sidebar,
            self._form,
            self._advert,
            self._menu,
        ]
        below = self._some(*self._random.sample(extras, len(extras)), self._footer)
        if self._random.random() < 0.1:
            above = below = ""
        return f"<html><body>{above}{self._article()}{below}</body></html>", "\n".join(
            self._main_text
        )

    def _article(self) -> str:
        is_semantic = self._style in ("tags", "classes")
        parts = [self._content("h1", 1, 12)] if self._random.random() < 0.85 else []
        if parts and is_semantic and self._random.random() < 0.3:
            parts = [self._region("header", "entry-header", parts[0])]
        detached_title = (
            parts.pop()
            if parts and self._style == "bare" and self._random.random() < 0.3
            else ""
        )
        if is_semantic and self._random.random() < 0.15:
            parts.insert(0, self._content("p", 1, 20))
            self._main_text.reverse()
        parts.append(
            self._content(
                "p",
                1 if is_semantic else 25,
                self._random.choice([8, 60]) if is_semantic else 60,
            )
        )
        for _ in range(self._random.randint(0, 7)):
            parts.append(self._passage(is_semantic))
            if self._style != "flat" and self._random.random() < 0.2:
                inserts = (
                    [
                        self._advert,
                        self._form,
                        self._comments,
                        self._link_list,
                        self._sidebar,
                    ]
                    if is_semantic
                    else []
                )
                parts.append(self._random.choice([self._breadcrumbs, *inserts])())
        return detached_title + self._region(
            self._random.choice(["article", "main"]), "post", "".join(parts)
        )

    def _passage(self, is_semantic: bool) -> str:
        match self._random.randrange(9):
            case 0:
                return self._content("h2", 1, 7) + self._content("p", 15, 90)
            case 1:
                items = "".join(self._content("li", 1, 14) for _ in range(3))
                return f"<ul>{items}</ul>{self._content('p', 15, 60)}"
            case 2:
                return self._content("p", 1, 10) + (
                    "" if self._style != "flat" else self._content("p", 20, 80)
                )
            case 3:
                prefix = self._words(1 if is_semantic else 6, 16)
                link_text = self._words(1, 9 if is_semantic else 5)
                self._main_text.append(f"{prefix} {link_text}")
                return f'<p>{prefix} <a href="/">{link_text}</a></p>'
            case 4:
                return self._content("blockquote", 8, 40)
            case 5 if self._style != "flat":
                self._main_text.append(
                    f"{self._words(0, 30)} {self._random.choice(_DISTRACTOR_PHRASES)}".strip()
                )
                return f"<p>{self._main_text[-1]}</p>"
            case 6 if is_semantic:
                return f'{self._content("p", 5, 40)}<p><a href="/">{self._content("b", 1, 12)}</a></p>'
            case _:
                return self._content("p", 10, 140)

    def _masthead(self) -> str:
        name = self._random.choice([self._link(1, 3), self._words(1, 3).upper()])
        tag = (
            self._random.choice(["div", "h1"])
            if self._style in ("tags", "classes")
            else "div"
        )
        return self._region(
            "header", "masthead", f"<{tag}>{name}</{tag}><div>{self._aside(3, 9)}</div>"
        )

    def _menu(self) -> str:
        items = "".join(
            f"<li>{self._link(1, 2)}</li>" for _ in range(self._random.randint(3, 7))
        )
        return self._region("nav", "menu", f"<ul>{items}</ul>")

    def _breadcrumbs(self) -> str:
        links = (self._link(1, 3) for _ in range(self._random.randint(3, 5)))
        return self._region(
            "nav",
            "breadcrumbs",
            f"<div>{self._random.choice([' ', ' | ']).join(links)}</div>",
        )

    def _cookie_notice(self) -> str:
        notice = f"<p>We use cookies. {self._aside(5, 35)} {self._link(1, 2)}</p>"
        return self._region("dialog", "cookie-notice", notice)

    def _advert(self) -> str:
        label = (
            "Advertisement: "
            if self._style == "flat" or self._random.random() < 0.3
            else ""
        )
        link = self._random.choice(["", self._link(1, 4)])
        return self._region(
            "aside", "ad", f"<div>{label}{self._aside(3, 24)} {link}</div>"
        )

    def _link_list(self) -> str:
        items = "".join(
            f"<li>{self._link(3, 10)}</li>" for _ in range(self._random.randint(2, 5))
        )
        return self._region(
            "aside", "related", f"<h3>{self._aside(1, 3)}</h3><ul>{items}</ul>"
        )

    def _sidebar(self) -> str:
        about = self._aside(3, 8) if self._style == "flat" else self._aside(10, 45)
        return self._region(
            "aside",
            "sidebar",
            f"<h3>{self._link(1, 3)}</h3><p>{about}</p>{self._menu()}",
        )

    def _form(self) -> str:
        fields = f"<p>Newsletter: {self._aside(3, 18)}</p><label>Address</label><input><button>Send</button>"
        return self._region("form", "signup", fields)

    def _comments(self) -> str:
        def generate_comment() -> str:
            text = self._aside(3, 14 if self._style == "flat" else 50)
            return self._region(
                "div",
                "item",
                f"<div>{self._link(1, 2)}</div><p>{text}</p><p>{self._link(1, 1)}</p>",
            )

        thread = "".join(generate_comment() for _ in range(self._random.randint(1, 4)))
        return self._region(
            'section id="comments"', "comments", f"<h3>{self._aside(1, 2)}</h3>{thread}"
        )

    def _footer(self) -> str:
        return self._region(
            "footer",
            "footer",
            f"{self._breadcrumbs()}<p>&copy; {self._aside(2, 30)}</p>",
        )

    def _region(self, tag: str, name: str, inner_html: str) -> str:
        match self._style:
            case "tags":
                return f"<{tag}>{inner_html}</{tag.split()[0]}>"
            case "classes":
                return f'<div class="{name}">{inner_html}</div>'
            case "bare":
                return f"<div>{inner_html}</div>"
            case _:
                return inner_html

    def _some(self, *region_builders: Callable[[], str]) -> str:
        """Render about two thirds of the regions at random. Some lack semantic markup even on a semantic page."""
        page_style, parts = self._style, []
        for build_region in region_builders:
            self._style = (
                "bare"
                if page_style != "flat" and self._random.random() < 0.25
                else page_style
            )
            if self._random.random() < 0.65:
                parts.append(build_region())
        self._style = page_style
        return "".join(parts)

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        self._main_text.append(self._words(min_words, max_words))
        return f"<{tag}>{self._main_text[-1]}</{tag}>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._aside(min_words, max_words)}</a>'

    def _aside(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text, title-cased so that it never equals a line of the main text."""
        return self._words(min_words, max_words).title()

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )
