"""Naive row-by-row reference implementations of the jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import timedelta
from html.parser import HTMLParser

import numpy as np

from stowline.plans.care.intake import OPENING_TEXT
from stowline.plans.catalog.pages import FilmSite


@dataclass
class Form:
    chat_id: int
    opened_by: int
    accepted: list[int] = field(default_factory=list)
    answers_given: int = 0
    outcome: str = "open"


def replay_dialogs(messages: list[tuple], timeout: timedelta | None) -> list[Form]:
    """Replay (chat_id, message_id, sent_at, text) rows and return the forms they open."""
    forms, open_forms, last_seen = [], {}, {}
    for chat_id, message_id, sent_at, text in sorted(
        set(messages), key=lambda row: row[1]
    ):
        if timeout and chat_id in open_forms and sent_at - last_seen[chat_id] > timeout:
            open_forms.pop(chat_id).outcome = "expired"
        last_seen[chat_id] = sent_at
        if text is None or text.split()[:1] in (["/start"], ["/new_request"]):
            continue
        if text == OPENING_TEXT:
            if chat_id in open_forms:
                open_forms[chat_id].outcome = "restarted"
            open_forms[chat_id] = Form(chat_id, message_id)
            forms.append(open_forms[chat_id])
        elif form := open_forms.get(chat_id):
            form.answers_given += 1
            is_phone = re.fullmatch(r"\+[0-9]+", text.strip())
            is_region = (
                re.fullmatch(r"\+?[0-9]+", text.strip()) and 0 < int(text) < 2**63
            )
            if (True, is_phone, is_region, True)[len(form.accepted)]:
                form.accepted.append(message_id)
            if len(form.accepted) == 4:
                open_forms.pop(chat_id).outcome = "completed"
    return forms


@dataclass
class _Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, _Node):
                yield from child.walk()

    def find_all(self, tag: str, css_class: str | None = None) -> list[_Node]:
        tag_matches = [
            node for node in self.walk() if isinstance(node, _Node) and node.tag == tag
        ]
        return [
            n
            for n in tag_matches
            if css_class in (None, *n.attributes.get("class", "").split())
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.stack = [_Node("", {})]
        self.in_text = False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {name: value or "" for name, value in attrs})
        self.stack[-1].children.append(node)
        self.in_text = False
        if tag not in ("br", "img", "meta"):
            self.stack.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        if depths := [
            depth for depth, node in enumerate(self.stack) if node.tag == tag
        ]:
            del self.stack[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        children = self.stack[-1].children
        if self.stack[-1].tag not in ("script", "style"):
            children.append(children.pop() + data if self.in_text else data)
            self.in_text = True


def extract_page_links(page: str | None) -> list[tuple[str, str]]:
    """Parse the page into a full DOM tree and return the first five (title, href) results."""
    results = []
    for result_node in _TreeBuilder(page or "").stack[0].find_all("div", "element"):
        for name_node in result_node.find_all("p", "name")[:1]:
            title = "".join(
                node.strip() for node in name_node.walk() if isinstance(node, str)
            )
            links = [link.attributes for link in name_node.find_all("a")[:1]]
            results += [(title, link["href"]) for link in links if "href" in link]
    return results[:5]


def build_adaptation_store(pages: list[tuple]) -> dict[str, dict[str, tuple[str, int]]]:
    """Return a ``{book_title: {film_title: (url, fetch_id)}}`` mapping in insertion order."""
    store = defaultdict(dict)
    for fetch_id, book_title, _, status, page in sorted(
        pages, key=lambda row: (row[2], row[0])
    ):
        for film_title, href in extract_page_links(page) if status == 200 else []:
            store[book_title].setdefault(
                film_title, (FilmSite().base_url + href, fetch_id)
            )
    return store


def format_digest(films: dict[str, tuple[str, int]]) -> str | None:
    return "\n".join(f"{title}: {url}" for title, (url, _) in films.items()) or None


def title_lookups(messages: list[tuple]) -> list[tuple[int, int, str]]:
    """Return the distinct (message_id, chat_id, title) lookups, sorted by message ID."""
    book_messages = {(row[0], row[2], row[4]) for row in messages if row[1] == "books"}
    return sorted(
        row
        for row in book_messages
        if row[2] is not None and not row[2].startswith("/")
    )


def title_replies(messages: list[tuple], pages: list[tuple]) -> list[tuple]:
    books, replies = {}, []
    for message_id, chat_id, title in title_lookups(messages):
        if is_new := title not in books:
            fetches = sorted(
                (p for p in pages if p[1] == title), key=lambda p: (p[2], p[0])
            )
            books[title] = len(books) + 1, build_adaptation_store(fetches[:1])[title]
        book_id, films = books[title]
        replies.append(
            (message_id, chat_id, book_id, is_new, len(films), format_digest(films))
        )
    return replies


def merge_overlapping_sets(sets: list[set]) -> set[frozenset]:
    """Merge overlapping sets into disjoint groups."""
    groups: set[frozenset] = set()
    for members in sets:
        overlapping = {group for group in groups if group & members}
        groups = (groups - overlapping) | {frozenset(members).union(*overlapping)}
    return groups


def cosine_similarity(left, right) -> float:
    left = np.array(left, dtype=float)
    right = np.array(right, dtype=float)
    return round(float(left @ right / np.linalg.norm(left) / np.linalg.norm(right)), 9)
