"""Generate varied synthetic training pages by rendering articles in random layouts."""

from collections.abc import Callable
from html import escape
from random import Random

# The semantic tag and commonly used class names for each page component.
_PARTS = {
    "header": ("header", ("header", "site-header", "masthead", "top")),
    "menu": ("nav", ("menu", "navbar", "main-nav", "breadcrumbs")),
    "notice": ("div", ("cookie-notice", "consent", "alert", "popup")),
    "advert": ("div", ("ad", "advert", "sponsored", "promo-box")),
    "form": ("form", ("newsletter", "search", "signup")),
    "related": ("aside", ("related-posts", "share", "popular", "tags")),
    "sidebar": ("aside", ("sidebar", "side", "widget-area")),
    "comments": ("section", ("comments", "discussion", "responses")),
    "comment": ("article", ("comment", "item", "post")),
    "footer": ("footer", ("footer", "site-footer", "bottom", "legal")),
    "main": ("main", ("main", "content", "column")),
    "article": ("article", ("article", "post", "entry", "story")),
    "heading": ("header", ("entry-header", "title")),
    "body": ("div", ("entry-content", "article-body", "text")),
    "section": ("section", ("section", "block")),
    "wrapper": ("div", ("page", "container", "wrap", "layout has-sidebar")),
}
_MARKUP_STYLES = ("semantic", "named", "anonymous")
_LINE_TEMPLATES = ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>")
_FILLER = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor"
_ARTICLE_LENGTHS = (3, 3, 6, 6, 10, 10, 10, 60)
_SOURCE_PARAGRAPHS = 10
_MAX_PARAGRAPH_LENGTH = 1_200


class RandomPage:
    """A synthetic page built from source paragraphs, exposing its `html` and article `blocks`.

    Components are marked with semantic tags, descriptive class names, or neither. They share the
    article's vocabulary, so a model can distinguish them only by structure.
    """

    def __init__(self, paragraphs: list[str], rng: Random):
        self._random = rng
        self._design = rng.choice(_MARKUP_STYLES)
        sample = rng.choices(paragraphs or [_FILLER], k=_SOURCE_PARAGRAPHS)
        self._paragraphs = [
            paragraph[:_MAX_PARAGRAPH_LENGTH].split() for paragraph in sample
        ]
        self._class_names = {
            name: rng.choice(classes) for name, (_, classes) in _PARTS.items()
        }
        self._paragraphs_per_extra = rng.choice([2, 2, 20])
        self.blocks: list[str] = []
        self.html = f"<html><body>{self._page()}</body></html>"

    def _page(self) -> str:
        top = self._some(self._notice, self._header, self._menu, self._advert)
        if self._chance(0.1):
            return self._article(wrapped=self._chance(0.5))
        if self._design != "anonymous" and self._chance(0.15):
            return top + self._without_article()
        main = self._article() + self._some(self._related, self._comments, self._form)
        columns = [self._perhaps("main", main), self._some(self._sidebar)]
        self._random.shuffle(columns)
        middle = self._perhaps("wrapper", "".join(columns))
        if self._design != "semantic" and self._chance(0.25):
            middle = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        bottom = self._some(self._advert, self._footer, self._footer, self._notice)
        return self._perhaps("wrapper", top + middle + bottom)

    def _without_article(self) -> str:
        boilerplate = self._some(self._sidebar, self._comments, self._form, chance=0.2)
        return (
            self._perhaps("article", "")
            + boilerplate
            + self._some(self._footer, chance=0.8)
        )

    def _article(self, wrapped: bool = True) -> str:
        title_tag = self._random.choice(
            ["h1", "h1", "h1", "h2", None] if wrapped else ["h1", None]
        )
        title = (
            self._perhaps("heading", self._block(title_tag, self._words(2, 12)), 0.2)
            if title_tag
            else ""
        )
        tag = self._random.choice(["p", "p", "p", "p", "div", "br"])
        num_sections = self._random.choice([1, 1, 1, 3])
        passage_range = self._times(
            1, self._random.choice(_ARTICLE_LENGTHS) // num_sections
        )
        parts = [
            "".join(self._passage(tag) for _ in passage_range)
            for _ in range(num_sections)
        ]
        body = (
            "".join(self._part("section", part) for part in parts)
            if num_sections > 1
            else parts[0]
        )
        if not wrapped:
            return title + body
        boilerplate = self._some(
            self._related, self._comments, self._footer, chance=0.15
        )
        return self._part(
            "article", title + self._perhaps("body", body, 0.4) + boilerplate
        )

    def _passage(self, tag: str) -> str:
        """Render a paragraph, sometimes followed by another content or boilerplate element."""
        words = self._random.choice(self._paragraphs)
        paragraph = self._block(
            tag, self._words(10, 90) if self._chance(0.3) else " ".join(words)
        )
        match self._random.randrange(self._paragraphs_per_extra * 10):
            case 0 | 1:
                return paragraph + self._block(
                    self._random.choice(["h2", "h3"]), self._words(1, 8)
                )
            case 2 | 3:
                items = [
                    self._block("li", self._words(1, 14)) for _ in self._times(2, 5)
                ]
                return f"{paragraph}<ul>{''.join(items)}</ul>"
            case 4:
                quote_tag = self._random.choice(["blockquote", "pre"])
                return paragraph + self._block(quote_tag, self._words(5, 40))
            case 5:
                cells = [
                    self._block("td", self._words(1, 4)) for _ in self._times(2, 6)
                ]
                rows = (
                    "".join(cells[start : start + 2])
                    for start in range(0, len(cells), 2)
                )
                return f"{paragraph}<table><tr>{'<tr>'.join(rows)}</table>"
            case 6 | 7 | 8:
                return (
                    paragraph
                    + self._random.choice([self._advert, self._related, self._form])()
                )
            case 9 if self._design != "anonymous":
                return paragraph + self._block("p", f"{self._words(1, 20)} privacy")
            case 10 if self._design != "anonymous":
                part_name = self._random.choice(["sidebar", "advert", "notice"])
                return paragraph + self._part(part_name, self._line(8, 60))
        return paragraph

    def _block(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        words = escape(text).split(" ")
        if tag in ("p", "li", "div") and len(words) > 6 and self._chance(0.3):
            start = self._random.randrange(len(words))
            words[start : start + 4] = [
                f'<a href="/">{" ".join(words[start : start + 4])}</a>'
            ]
        return (
            f"{' '.join(words)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _header(self) -> str:
        name = self._random.choice(
            [self._link(3), f"<h1>{self._link(3)}</h1>", self._line(1, 3)]
        )
        return self._part(
            "header", name + self._some(self._menu, lambda: self._line(3, 10))
        )

    def _menu(self) -> str:
        links = [self._link(2) for _ in self._times(2, 6)]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._part("menu", list_html if self._chance(0.6) else " | ".join(links))

    def _notice(self) -> str:
        text = self._line(5, 35, "We use cookies. ")
        return self._part(
            "notice", text + self._random.choice(["<button>OK</button>", ""])
        )

    def _advert(self) -> str:
        link_ad = f"<div>{self._link(12)}</div>"
        text_ad = self._line(4, 25, "Advertisement: ")
        return self._part("advert", link_ad if self._chance(0.4) else text_ad)

    def _form(self) -> str:
        fields = (
            f"<label>{escape(self._words(1, 4))}</label><input><button>Send</button>"
        )
        return self._part(
            "form", self._some(lambda: self._line(3, 20, "Subscribe ")) + fields
        )

    def _related(self) -> str:
        heading = self._some(lambda: f"<h3>{escape(self._words(1, 3))}</h3>")
        links = "".join(f"<li>{self._link(9)}</li>" for _ in self._times(2, 4))
        return self._part("related", f"{heading}<ul>{links}</ul>")

    def _sidebar(self) -> str:
        widgets = self._some(lambda: self._line(8, 60), self._advert, self._form)
        return self._part("sidebar", self._related() + widgets)

    def _comments(self) -> str:
        heading = self._some(
            lambda: f"<h3>{self._random.choice(['Comments', 'Antworten'])}</h3>"
        )
        has_author = self._chance(0.7)
        wrapped = self._design == "anonymous" or self._chance(0.6)
        authors = [
            self._line(1, 3, "Reply ") if has_author else "" for _ in self._times(1, 5)
        ]
        texts = [author + self._line(4, 120) for author in authors]
        comments = [self._part("comment", text) if wrapped else text for text in texts]
        return self._part(
            "comments", heading + "".join(comments) + self._some(self._form)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(self._menu) + self._line(3, 30, "&copy; ")
        )

    def _part(self, name: str, inner_html: str) -> str:
        tag, _ = _PARTS[name]
        if self._design == "semantic" and tag != "div":
            return f"<{tag}{' id=comments' * (name == 'comments')}>{inner_html}</{tag}>"
        if self._design == "anonymous" or self._chance(0.03):
            return f'<div class="c{list(_PARTS).index(name)}">{inner_html}</div>'
        return f'<div class="{self._class_names[name]}">{inner_html}</div>'

    def _perhaps(self, name: str, inner_html: str, chance: float = 0.5) -> str:
        return self._part(name, inner_html) if self._chance(chance) else inner_html

    def _some(self, *renderers: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(render() for render in renderers if self._chance(chance))

    def _line(self, min_words: int, max_words: int, prefix: str = "") -> str:
        text = prefix * self._chance(0.5) + escape(self._words(min_words, max_words))
        return self._random.choice(_LINE_TEMPLATES).format(text)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{escape(self._words(1, max_words))}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._random.choice(self._paragraphs)
        return " ".join(
            self._random.choices(words, k=self._random.randint(min_words, max_words))
        )

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
