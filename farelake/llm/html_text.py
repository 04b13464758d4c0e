"""Extract the readable text, title, meta tags and links from an HTML page in one pass, tolerating malformed markup."""

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
LINK_ATTRIBUTES = dict(
    a="href",
    area="href",
    link="href",
    img="src",
    iframe="src",
    script="src",
    form="action",
)

# Any unclosed construct matches to the end of the page, so the regex never needs to backtrack.
_INSIDE_TAG = r"""(?:=\s*"[^"]*"?|=\s*'[^']*'?|[^>=]+|=)*"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|template|textarea)(?![^\s/>])({_INSIDE_TAG})>?(.*?)(?:</\1(?![^\s/>])[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_INSIDE_TAG})>?"
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")


class Page(NamedTuple):
    """A parsed page. `text` is the title followed by one line per block. Links have `path`, `url` and optional `text`."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> Page:
    """Parse an HTML page, unescaping character references and collapsing whitespace.

    Scripts, styles, templates and comments are excluded from the text.
    """
    title, metas, links = None, [], []
    lines = []
    fragments = []
    open_anchor = None
    position = 0
    for match in _MARKUP.finditer(html):
        fragments.append(html[position : match.start()])
        position = match.end()
        raw_tag, raw_attributes, content, closing_slash, tag, attributes = (
            match.groups()
        )
        tag = (raw_tag or tag or "").lower()
        attributes = raw_attributes or attributes

        if open_anchor and (tag == "a" or tag in BLOCK_ELEMENTS):
            link, start_index = open_anchor
            link["text"], open_anchor = _clean_text(fragments[start_index:]), None
        if tag in BLOCK_ELEMENTS:
            lines.append(_clean_text(fragments))
            fragments = []
        elif closing_slash:
            continue
        elif tag == "title" and title is None:
            title = _clean_text([content])
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag in LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes or "").get(LINK_ATTRIBUTES[tag])
        ):
            links.append({"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url})
            open_anchor = (links[-1], len(fragments)) if tag == "a" else open_anchor
    lines.append(_clean_text([*fragments, html[position:]]))
    return Page("\n".join(filter(None, [title, *lines])), title, metas, links)


def _clean_text(fragments: list[str]) -> str:
    return " ".join(unescape("".join(fragments)).split())


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attribute_text):
        attributes.setdefault(name.lower(), unescape("".join(value)))
    return attributes
