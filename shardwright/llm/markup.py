"""Extract the visible text, title, links and meta tags from HTML in a single pass, tolerating malformed markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that begin a new line of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    **dict.fromkeys(("a", "area", "link"), "href"),
    **dict.fromkeys(("iframe", "img", "script"), "src"),
    "form": "action",
}

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>script|style|template|title)(?![\w-])(?P<raw_attributes>{_ATTRIBUTES})>
                (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
            | (?P<closing>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES})>
            | [!?][^<>]*+> )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Page:
    text: str = ""
    title: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`.

    Block elements and newlines inside `pre` start a new line. The text excludes scripts, styles, comments and titles.
    """
    page = Page()
    text_parts = []
    position = 0
    open_link = None
    newline_replacement = " "
    for tag in _MARKUP.finditer(html):
        text_parts.append(
            html[position : tag.start()].replace("\n", newline_replacement)
        )
        position = tag.end()
        raw_name, raw_attributes, content, closing, name, attributes = tag.groups("")
        name = (name or raw_name).lower()
        if name in BLOCK_ELEMENTS:
            text_parts.append("\n")
            if name == "pre":
                newline_replacement = " " if closing else "\n"
        elif closing:
            if name == "a" and open_link:
                link, start_index = open_link
                link["text"], open_link = (
                    _normalize_text("".join(text_parts[start_index:])),
                    None,
                )
        elif name == "title" and page.title is None:
            page.title = _normalize_text(content)
        elif name == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif (url_attr := LINK_ATTRIBUTES.get(name)) and (
            url := _parse_attributes(attributes or raw_attributes).get(url_attr)
        ):
            page.links.append({"path": f"{name.upper()}@/{url_attr}", "url": url})
            if name == "a":
                open_link = page.links[-1], len(text_parts)
    text_parts.append(html[position:].replace("\n", newline_replacement))
    page.text = "\n".join(
        filter(
            None, map(_normalize_text, filter(None, "".join(text_parts).split("\n")))
        )
    )
    return page


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
    """
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }
