"""Parse HTML into visible text blocks and their positions in the element tree. Tolerates malformed markup."""

import html
import re
from dataclasses import dataclass

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither markup nor page text.
RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
# Elements whose text is excluded from the body text.
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags and class/id/role keywords that indicate main content or boilerplate.
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Modifier classes such as has-sidebar or tag-social do not indicate the element's own role.
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:(?i:({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)(?:>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))?)"
    rf"|(/?[a-zA-Z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """An HTML element that references its parent by index. Parents precede their children."""

    tag: str
    attributes: str
    parent: int
    box: int  # index of the nearest enclosing block element, which may be this element
    linked: bool
    unseen: bool
    says_content: bool
    says_frame: bool


@dataclass(slots=True)
class TextBlock:
    """A whitespace-normalized paragraph or line, with its block element's index and its link density."""

    text: str
    element: int
    link_share: float


def _classify_element(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Return flags for whether an element is hidden, has a content hint, and has a boilerplate hint."""
    is_hidden, keywords = tag in HIDDEN_TAGS, set()
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role") and tag not in ("html", "body"):
            for token in value.split():
                parts = [part.lower() for part in _NAME_PART_PATTERN.findall(token)]
                keywords.update(parts if MODIFIER_KEYWORDS.isdisjoint(parts) else ())
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    has_content_hint = tag in CONTENT_TAGS or not CONTENT_KEYWORDS.isdisjoint(keywords)
    return (
        is_hidden,
        has_content_hint,
        tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(keywords),
    )


def parse(page: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse a page into its elements, under a single root, and its text blocks in document order."""
    elements, blocks = [Element("", "", 0, 0, False, False, False, False)], []
    current, open_tags, fragments, link_chars = 0, {}, [], 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            blocks.append(
                TextBlock(text, elements[current].box, min(link_chars / len(text), 1.0))
            )
        fragments.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current
        closed = elements[current]
        if fragments and closed.box == current and not closed.unseen:
            flush_block()
        open_tags[closed.tag] -= 1
        current = closed.parent
        return closed.tag

    parts = [None, None, None, *_MARKUP_PATTERN.split(page.removeprefix("\ufeff"))]
    for tag, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
        tag = tag and tag.lower()
        if tag and tag[0] == "/":
            while open_tags.get(tag[1:]) and close_element() != tag[1:]:
                pass
        elif tag:
            is_block = tag in BLOCK_TAGS
            if is_block and not (
                elements[current].unseen and not elements[elements[current].box].unseen
            ):
                while elements[elements[current].box].tag in (
                    "p",
                    *IMPLIED_END_TAGS.get(tag, ()),
                ):
                    close_element()
                flush_block()
            elif tag == "br":
                flush_block()
            if tag not in VOID_TAGS and (
                is_block or tag == "a" or not attributes.endswith("/")
            ):
                parent, (is_hidden, *hints) = elements[current], _classify_element(
                    tag, attributes
                )
                box, in_link = (
                    len(elements) if is_block else parent.box
                ), parent.linked or tag == "a"
                elements.append(
                    Element(
                        tag,
                        attributes,
                        current,
                        box,
                        in_link,
                        parent.unseen or is_hidden,
                        *hints,
                    )
                )
                current = len(elements) - 1
                open_tags[tag] = open_tags.get(tag, 0) + 1
        if text and not elements[current].unseen:
            fragments.append(html.unescape(text))
            link_chars += len(fragments[-1]) if elements[current].linked else 0
    flush_block()
    return elements, blocks
