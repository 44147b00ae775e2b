"""Generate training data for the block labeller without manual annotation.

Crawled pages are weakly labelled wherever their markup is unambiguous. To cover ambiguous markup,
text from those pages is also inserted into random synthetic layouts, where the main content is
known by construction and semantic tags and class names are often omitted.
"""

from collections.abc import Sequence
from html import escape
from random import Random
from typing import NamedTuple

from faregate.llm.html_blocks import LABEL_ATTRIBUTE, Page
from faregate.llm.lstm import UNLABELLED


class PageSection(NamedTuple):
    """A type of page section, with its semantic HTML tags and common class names."""

    tags: str
    names: str


PAGE_SECTIONS = {
    "header": PageSection(
        "header", "header site-header masthead topbar branding logo banner"
    ),
    "menu": PageSection(
        "nav", "nav navbar navigation menu main-menu main-nav breadcrumb breadcrumbs"
    ),
    "sidebar": PageSection(
        "aside", "sidebar side aside widget widgets rail secondary complementary"
    ),
    "related": PageSection(
        "aside nav", "related related-posts recommended popular more trending teaser"
    ),
    "tools": PageSection(
        "footer nav", "share sharing social tags post-tags pagination pager toolbar"
    ),
    "notice": PageSection(
        "dialog aside", "notice cookie cookies consent gdpr alert popup modal hidden"
    ),
    "advert": PageSection(
        "aside", "ad ads advert advertisement ad-slot sponsor sponsored promo banner"
    ),
    "form": PageSection("form", "form newsletter subscribe signup search login"),
    "comments": PageSection(
        "", "comments comment-list discussion responses replies thread feedback"
    ),
    "comment": PageSection("", "comment reply response comment-body"),
    "footer": PageSection(
        "footer", "footer site-footer foot bottom copyright legal colophon contentinfo"
    ),
}
ARTICLE = PageSection(
    "article main",
    "article content main post entry story text prose article-body entry-content post-content",
)
_WRAPPER_NAMES = (
    "page wrapper wrap container row col inner layout grid box block site body".split()
)
_LAYOUT_NAMES = "content main has-sidebar with-ads nav-open".split()
_ALT_PARAGRAPH_TEMPLATES = [
    "<div>{}</div>",
    "{}<br>",
    "<div><p>{}</div>",
    "<section><p>{}</section>",
]

_FALLBACK_WORDS = (
    "The old road runs along a river and over the hills to a small town.".split()
)

# Words are sampled repeatedly, so a single very long one would inflate the generated pages.
_MAX_WORD_LENGTH = 40


def labels_from_markup(page: Page) -> list[int]:
    """Infer a label for each block from the page's markup.

    Plain text directly inside an article gets 1, and blocks that are only inside boilerplate
    sections get 0. Ambiguous blocks are `UNLABELLED`.
    """

    def collect_keywords(*sections: PageSection) -> set[str]:
        return {
            word
            for section in sections
            for word in " ".join(section).split()
            if "-" not in word
        }

    main_keywords = collect_keywords(ARTICLE)
    boilerplate_keywords = collect_keywords(*PAGE_SECTIONS.values())
    states = {None: (False, False)}
    for element in page.elements:
        keywords, (in_main, in_boilerplate) = {element.tag, *element.names}, states[
            element.parent
        ]
        # A wrapper spanning most of the page may be named after any section it contains.
        is_boilerplate = (
            bool(keywords & boilerplate_keywords)
            and 2 * element.chars < page.elements[0].chars
        )
        states[element] = (
            in_main or bool(keywords & main_keywords),
            in_boilerplate or is_boilerplate,
        )

    def infer_label(element) -> int:
        in_main, in_boilerplate = states[element]
        if in_boilerplate:
            return UNLABELLED if in_main or element.tag == "h1" else 0
        while element.tag in ("b", "i", "em", "strong"):
            element = element.parent
        is_text = element.tag in ("p", "h1", "h2", "h3") and not element.names
        if is_text and element.parent.tag == "article" and not element.parent.names:
            return (
                1 if 2 * element.parent.chars > page.elements[0].chars else UNLABELLED
            )
        return UNLABELLED

    return [infer_label(block.element) for block in page.blocks]


def labels_from_attributes(page: Page) -> list[int]:
    """Return each block's label from the nearest enclosing `LABEL_ATTRIBUTE`, defaulting to 1."""
    return [int(block.element.label != "0") for block in page.blocks]


class SyntheticPageGenerator:
    """Generates random labelled HTML pages with text sampled from `words`."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = [
            escape(word[:_MAX_WORD_LENGTH]) for word in words or _FALLBACK_WORDS
        ]
        self._words *= 1 + 1000 // len(self._words)
        self._random = Random(seed)

    def page(self) -> str:
        """Generate a page with `LABEL_ATTRIBUTE` set on the article and all boilerplate sections."""
        # Probabilities that a section uses a semantic tag and a descriptive class name.
        self._tagged, self._named = self._pick(
            [(1, 0.2), (1, 1), (0, 1), (0.5, 0.7), (0, 0)]
        )
        self._paragraph_shape = self._pick(["<p>{}</p>"] * 8 + _ALT_PARAGRAPH_TEMPLATES)
        self._wordiness = self._pick([6, 25, 50, 90])
        if self._chance(0.05):
            return self._article()
        if self._chance(0.1):
            return self._table_layout()
        density = self._pick([0.4, 1, 1, 1.3])
        before = self._parts("menu sidebar advert notice", 0.1 * density)
        after = self._parts("tools related advert form", 0.2 * density)
        middle = self._wrapped(
            before + self._article() + after + self._parts("comments", 0.45)
        )
        if self._chance(0.3 * self._tagged):
            middle = f"<main>{middle}</main>"
        left = self._parts("sidebar", 0.2 * density)
        right = self._parts("sidebar", 0.35 * density)
        top = self._parts("header menu", 0.7 * density) + self._parts(
            "notice advert", 0.3 * density
        )
        bottom = self._parts("comments form", 0.1) + self._parts(
            "footer", 0.85 * density
        )
        if self._named and self._chance(0.4):
            left = left + self._told_part()
            right = self._told_part() + right
        prefix, suffix = (self._parts("notice", 0.15) for _ in range(2))
        if self._chance(0.15):
            prefix = self._stray("a", "", 3) + prefix
            suffix = suffix + self._stray("a", "", 3)
        body = self._wrapped(
            prefix + top + self._wrapped(left + middle + right) + bottom + suffix
        )
        return f"<form>{body}</form>" if self._chance(0.02) else body

    def _table_layout(self) -> str:
        def make_cell(section_types: str, probability: float) -> str:
            section_type = self._pick(section_types.split())
            start_tag = f'<td class="{self._name(PAGE_SECTIONS[section_type])}" {LABEL_ATTRIBUTE}="0">'
            return (
                start_tag + self._filling(section_type)
                if self._chance(probability)
                else ""
            )

        article = f'<td class="{self._name(ARTICLE)}">{self._article(boxed=0.3)}'
        middle = (
            make_cell("menu sidebar", 0.7) + article + make_cell("sidebar advert", 0.5)
        )
        rows = [make_cell("header menu", 0.8), make_cell("notice advert", 0.3), middle]
        rows += [make_cell("comments", 0.3), make_cell("footer", 0.8)]
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _article(self, boxed: float = 0.9) -> str:
        title = self._pick(["<h1>{}</h1>"] * 10 + ["<h2>{}</h2>", "", ""]).format(
            self._text(7)
        )
        if title and self._chance(0.25):
            tag = "header" if self._chance(self._tagged) else "div"
            title = self._element(
                tag, self._pick(["", "entry-header", "title", "headline"]), title
            )
        body = self._paragraph() + self._several(
            self._article_item, 0, self._pick([1, 5, 10, 18])
        )
        if self._chance(0.3):
            body = self._element("div", self._name(ARTICLE), body)
        body += self._parts("tools related form comments", 0.1 * max(self._named, 0.5))
        body += self._told_part() if self._named and self._chance(0.3) else ""
        if not self._chance(boxed):
            return title + body
        prefix, content = (title, body) if self._chance(0.1) else ("", title + body)
        article = prefix + self._box(ARTICLE, content)
        if self._named and self._chance(0.1):
            article += self._told_part() + self._box(
                ARTICLE, self._several(self._paragraph, 1, 6)
            )
        return article

    def _article_item(self) -> str:
        match self._random.randrange(22):
            case 0 | 1:
                return self._heading() + self._paragraph()
            case 2:
                return self._list(lambda: self._text(9))
            case 3:
                quoted = self._pick([self._paragraph(), self._text(25)])
                return self._element(self._pick(["blockquote", "pre"]), "", quoted)
            case 4:
                return f"<table>{self._several(self._table_row, 1, 3)}</table>"
            case 5:
                content = self._heading() + self._several(self._paragraph, 1, 3)
                return self._element(self._pick(["section", "div"]), "", content)
            case 6 | 7 if self._named:
                return self._told_part() + self._paragraph()
            case 6:
                return (
                    self._box(PAGE_SECTIONS["related"], self._links(4))
                    + self._paragraph()
                )
            case 8:
                templates = [
                    "<figure><figcaption>{}</figcaption></figure>",
                    "<dl><dt>{}<dd>{}</dl>",
                ]
                return self._pick(templates).format(self._text(6), self._text(15))
        return self._paragraph()

    def _told_part(self) -> str:
        """Generate a boilerplate section that may differ from the article only in its markup."""
        section_type = self._pick(
            ["advert", *(key for key in PAGE_SECTIONS if key != "header")]
        )
        if self._chance(0.2):
            return self._stray(
                self._pick(["p", "span"]),
                self._name(PAGE_SECTIONS[section_type], surely=True),
                15,
            )
        content = (
            self._several(self._paragraph, 1, 3)
            if self._chance(0.5)
            else self._filling(section_type)
        )
        return self._box(PAGE_SECTIONS[section_type], content, telling=True)

    def _stray(self, tag: str, class_name: str, typical_words: int) -> str:
        """Generate a standalone boilerplate element on its own line."""
        return f'<hr><{tag} class="{class_name}" {LABEL_ATTRIBUTE}="0">{self._text(typical_words)}</{tag}><hr>'

    def _filling(self, section_type: str) -> str:
        """Generate the inner HTML of a boilerplate section."""
        heading = self._heading() if self._chance(0.5) else ""
        match section_type:
            case "header":
                site_name = self._element(
                    self._pick(["h1", "div", "a", "p"]), "", self._text(3)
                )
                return (
                    site_name
                    + self._several(self._blurb, 0, 1)
                    + self._parts("menu form", 0.3)
                )
            case "menu" | "tools":
                return self._links(1)
            case "related" | "sidebar":
                builders = [
                    lambda: self._links(4),
                    self._teaser,
                    self._paragraph,
                    self._blurb,
                ]
                return heading + self._several(lambda: self._pick(builders)(), 1, 3)
            case "form":
                return (
                    heading + self._blurb() + f"<label>{self._text(3)}</label><input>"
                )
            case "comments":
                return (
                    heading
                    + self._several(self._comment, 1, 5)
                    + self._parts("form", 0.2)
                )
            case "footer":
                copyright_notice = self._pick(
                    ["&copy; {}", "<p>&copy; {}</p>", "{}"]
                ).format(self._text(10))
                links = self._several(lambda: self._links(2), 0, 1)
                return links + self._several(self._blurb, 0, 1) + copyright_notice
        return self._several(self._blurb, 1, 2)

    def _comment(self) -> str:
        author = self._element(
            self._pick(["div", "b", "a", "span", "h4"]), "", self._text(2)
        )
        body = (
            self._several(self._paragraph, 1, 2)
            if self._chance(0.8)
            else " " + self._text(25)
        )
        if self._chance(0.3 * self._named):
            body = self._element(
                "div", self._pick(["content", "text", "comment-content"]), body
            )
        tag = self._pick(["div", "div", "li", "article" if self._tagged else "div"])
        content = author + body if self._chance(0.8) else body
        return self._element(tag, self._name(PAGE_SECTIONS["comment"]), content)

    def _teaser(self) -> str:
        tag = "article" if self._chance(0.5 * self._tagged) else "div"
        return self._element(
            tag, "", f"<h3><a>{self._text(6)}</a></h3><p>{self._text(20)}</p>"
        )

    def _blurb(self) -> str:
        templates = [
            "{0} ",
            "<p>{0}</p>",
            "<p>{0} <a>{1}</a></p>",
            "<a>{0}</a>",
            "<span>{0}</span>",
        ]
        return self._pick(templates).format(
            self._text(self._pick([8, 25])), self._text(2)
        )

    def _paragraph(self) -> str:
        templates = ["{0}"] * 8 + [
            "{0} <a>{1}</a>.",
            "<b>{0}</b>",
            "<em>{0}</em>",
            "<span>{0}</span>",
        ]
        text = self._text(self._wordiness).rstrip(",.") + self._pick(
            [".", ".", ".", ""]
        )
        return self._paragraph_shape.format(
            self._pick(templates).format(text or ".", self._text(3))
        )

    def _heading(self) -> str:
        return self._element(self._pick(["h2", "h2", "h3", "h4"]), "", self._text(4))

    def _table_row(self) -> str:
        return f"<tr>{self._several(lambda: f'<td>{self._text(3)}</td>', 2, 3)}</tr>"

    def _links(self, typical_words: int) -> str:
        def make_link() -> str:
            return f"<a>{self._text(typical_words)}</a> "

        return (
            self._list(make_link)
            if self._chance(0.65)
            else self._several(make_link, 2, 6)
        )

    def _list(self, make_item) -> str:
        items = self._several(lambda: f"<li>{make_item()}</li>", 2, 5)
        return self._element(self._pick(["ul", "ul", "ol"]), "", items)

    def _parts(self, section_types: str, probability: float) -> str:
        selected_types = [
            key for key in section_types.split() if self._chance(probability)
        ]
        self._random.shuffle(selected_types)
        return "".join(
            self._box(PAGE_SECTIONS[key], self._filling(key)) for key in selected_types
        )

    def _box(self, section: PageSection, content: str, telling: bool = False) -> str:
        """Wrap `content` in a labelled container element.

        If `telling` is true, the tag or class name always identifies the section type.
        """
        tags = (
            section.tags
            if section.tags and self._chance(0.85 * self._tagged)
            else "div div section"
        )
        is_generic_tag = tags != section.tags
        class_name = self._name(
            section, is_generic_tag and (telling or self._tagged == 1)
        )
        if self._chance(0.15):
            content = self._element(
                "div", self._pick([*_WRAPPER_NAMES, "content", "text"]), content
            )
        tag = self._pick(tags.split())
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{section is ARTICLE:d}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        class_name = (
            self._pick(_WRAPPER_NAMES + _LAYOUT_NAMES)
            if self._chance(self._named)
            else ""
        )
        return (
            self._element("div", class_name, content) if self._chance(0.35) else content
        )

    def _name(self, section: PageSection, surely: bool = False) -> str:
        return (
            self._pick(section.names.split())
            if surely or self._chance(self._named)
            else ""
        )

    def _text(self, typical_words: int) -> str:
        count = min(
            1 + int(typical_words * self._random.lognormvariate(-0.2, 0.7)), 1000
        )
        start = self._random.randrange(len(self._words) - count + 1)
        return " ".join(self._words[start : start + count])

    def _several(self, make_item, min_count: int, max_count: int) -> str:
        return "".join(
            make_item() for _ in range(self._random.randint(min_count, max_count))
        )

    def _pick(self, choices: Sequence):
        return self._random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(tag: str, class_name: str, content: str) -> str:
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if class_name
            else f"<{tag}>{content}</{tag}>"
        )
