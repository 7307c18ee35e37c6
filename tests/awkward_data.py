"""Small random edge-case tables with frequent nulls, duplicates, conflicts and extreme values.

All names, contact details, chat messages and pages are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from stowline.plans.care.intake import OPENING_TEXT

BATCH_DATES = [date(2024, 1, 1), date(2024, 4, 1), date(2024, 4, 2), date(2024, 10, 1)]
DAYS = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2024, 2, 29),
    *BATCH_DATES,
    date(9999, 12, 31),
]
TEXTS = [
    *(None, "", " ", "ana-lu d'vor 2ND", " иВАН\t"),
    *('a "b", c\\', "x\r\ny", "end\r", "NULL", "🙂é"),
]
MONEY = [None, *map(Decimal, ("0.00", "-1.50", "19.99", "250.00", "99999999.99"))]
AMOUNTS = [None, 0, -3, 1, 2, 7, 7, 2**31 - 1]
TITLES = [
    "Dune",
    "dune",
    "Dune ",
    "",
    "a b/c~*+я%2F",
    "Solaris",
    "Emma",
    "/start",
    None,
]
DIALOG = [
    *[OPENING_TEXT] * 4,
    *(
        f" {OPENING_TEXT}",
        None,
        "",
        "/start",
        " /new_request x",
        "/starter",
        "Ann",
        "\xa0Bo\n",
    ),
    *("+7", "+0", "+123 ", "+" + "9" * 20, "+٧", "5", "007", "0", "-4", "7.5"),
]
MARKUP = [
    *[
        '<div class="element">',
        "<DIV CLASS='a element'>",
        '<div class="elements">',
        "</div>",
    ]
    * 2,
    *[
        '<p class="name">',
        "<p class=name><a href=/1>",
        "<p>",
        "</p>",
        "</a>",
        "<b>",
        "</b>",
    ]
    * 2,
    *(
        '<a title="a > b" href="/f?a=1&amp;b">',
        "<a>",
        "<a href>",
        "<br>",
        "</br>",
        "</span>",
    ),
    *(
        "<!-- <p class=name> -->",
        "<script>'</p><a href=x>'</script>",
        " A ",
        "B&nbsp;",
        "1 < 2",
    ),
]
WORDS = ["sql", "SQL", "индекс", "x²", "join", "view", "42", "a_b", "?!"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _RandomDataGenerator(seed)
    unique_tables = {
        "search_pages": generator.pages(40),
        "note_files": generator.note_files(40),
        "documents": [
            (i, generator.choice([generator.prose(), *TEXTS])) for i in range(30)
        ],
        "embeddings": [(i - 5, generator.vector()) for i in range(40)],
    }
    to_duplicate = {**generator.retail(), **generator.extracts()}
    to_duplicate.update(
        api_calls=generator.calls(300), chat_messages=generator.messages(900)
    )
    tables = {
        **unique_tables,
        **{name: generator.with_copies(rows) for name, rows in to_duplicate.items()},
    }
    corrections = [row[:-1] for row in generator.retail()["stage_orders"][:80]]
    return {**tables, "order_corrections": generator.with_copies(corrections)}


def random_page(rng: random.Random) -> str:
    return "".join(rng.choices(MARKUP, k=rng.randrange(70)))


class _RandomDataGenerator(random.Random):
    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def rows(self, count: int, *domains: list) -> list[tuple]:
        return [tuple(map(self.choice, domains)) for _ in range(count)]

    def retail(self) -> dict[str, list[tuple]]:
        ids = [None, -1, 0, 2**62, *range(1, 7)]
        order_ids = [None, 2**63 - 1, *range(-2, 60)]
        emails = [
            None,
            "",
            "A@b.example",
            "a@b.example",
            "a@b.example\n",
            "c@d.example",
            "c@d",
        ]
        phones = [
            None,
            "",
            "+7 (000) 111-22-33",
            "80001112233",
            "80001112244 x12345",
            "8٠٠٠",
        ]
        dates = [day.isoformat() for day in DAYS] * 3
        dates += [None, "2024", "2023-02-29", "0000-01-01"]
        dates += [" 2024-01-01", "2024-1-1", "2024-01-01\n"]
        kinds = ["count", "move", "count", "move", "Count"]
        return {
            "stage_clients": self.rows(
                40, ids[:-1], TEXTS, emails, phones, TEXTS, BATCH_DATES
            ),
            "stage_products": self.rows(
                60, ids[:-1], TEXTS, TEXTS, MONEY, BATCH_DATES[1:]
            ),
            "stage_warehouses": self.rows(
                30, ids[:-1], TEXTS, AMOUNTS, BATCH_DATES[:3]
            ),
            "stage_orders": self.rows(
                400, order_ids, ids, ids, dates, AMOUNTS, BATCH_DATES
            ),
            "stage_stock": self.rows(
                500, ids, kinds, ids, ids, [None, *DAYS], *[AMOUNTS] * 3
            ),
            "stage_activities": self.rows(150, order_ids, [None, *DAYS], TEXTS, TEXTS),
        }

    def extracts(self) -> dict[str, list[tuple]]:
        texts = [None, "a", "a", "a", "A "]
        ids = [None, *range(9)]
        people = [
            (
                person_id,
                kind,
                *self.rows(1, texts, texts, texts, [None, 1, 1, 1, person_id])[0],
                day,
            )
            for day in BATCH_DATES[:3]
            for kind in ("client", "nurse", "doctor")
            for person_id in range(1, 8)
            if self.random() < 0.7
        ]
        requests = [
            (request_id, *self.rows(1, ids, ids, [None, *DAYS], texts, MONEY)[0], day)
            for day in BATCH_DATES[1:]
            for request_id in range(-30, 9)
            if self.random() < 0.6
        ]
        return {"care_people": people, "care_requests": requests}

    def calls(self, count: int) -> list[tuple]:
        valid_body = {
            "name": "a",
            "phone": "a",
            "specialization": "a",
            "region_id": 1,
            "client_id": "2",
        }
        valid_body.update(
            nurse_id=8, service_date="2024-02-29", status="", service_cost=10.005
        )
        overrides = [{}] * 8 + [
            {"name": "b"},
            {"region_id": 2},
            {"service_cost": "2.5e3"},
        ] * 2
        overrides += [
            {"name": 17, "status": None},
            {"region_id": 1.0, "service_date": "2024"},
        ]
        bodies = [json.dumps({**valid_body, **override}) for override in overrides] + [
            None,
            "[]",
            "{",
        ]
        methods = ["POST"] * 3 + ["PUT"] * 12 + ["DELETE", "DELETE", "put"]
        entities = ["clients", "clients", "nurses", "requests"] * 3 + ["client"]
        rows = self.rows(count, methods, entities, [None, *range(1, 14)], bodies)
        start = datetime(2024, 11, 2)
        interval = timedelta(minutes=17)
        return [(3 * i - 10, start + i * interval, *row) for i, row in enumerate(rows)]

    def messages(self, count: int) -> list[tuple]:
        # The timestamps span the hour skipped by New York's daylight saving time transition.
        rows, sent_at = [], datetime(2024, 3, 10, 1)
        for index in range(count):
            sent_at += timedelta(
                minutes=self.choice([0] * 12 + [1, 1, 1, 30, 31, -40, 2000])
            )
            bot = self.choice(["care"] * 8 + ["books", "notes"])
            questions = [self.prose()] * 5 + ["/start", None]
            texts_by_bot = {"care": DIALOG, "books": TITLES, "notes": questions}
            chat_id = self.choice([1, 1, 1, 1, 2, -3, index // 40])
            vector = self.vector() if bot == "notes" else None
            rows.append(
                (
                    index**3 - 50,
                    bot,
                    chat_id,
                    sent_at,
                    self.choice(texts_by_bot[bot]),
                    vector,
                )
            )
        return rows

    def pages(self, count: int) -> list[tuple]:
        fetch_times = [datetime(2024, 5, day) for day in (1, 2, 3)]
        fetches = self.rows(
            count,
            [*TITLES[:4], "Emma", "Unasked"],
            fetch_times,
            [200] * 5 + [404, None],
        )
        pages = [
            (i, *fetch, random_page(self) or None) for i, fetch in enumerate(fetches)
        ]
        return [*pages, (count, "Solaris", fetch_times[0], None, random_page(self))]

    def note_files(self, count: int) -> list[tuple]:
        rows = []
        for note_id in range(count):
            text, vector = self.prose(), self.vector()
            for day in self.sample(BATCH_DATES, 3):
                folder = self.choice(["a"] * 5 + ["_b/.c", "д %20[x].md"])
                path = f"{folder}/{note_id}{self.choice(['.md'] * 9 + ['.MD'])}"
                content = self.choice([text] * 6 + [self.prose(), None])
                rows.append((note_id, path, content, vector, day))
        return rows

    def prose(self) -> str:
        return " ".join(self.choices(WORDS, k=self.randrange(6)))

    def vector(self) -> list[float | None] | None:
        """Return a random embedding, occasionally a null or invalid one.

        Valid vectors share a few directions at varying magnitudes, so similarity ties are common.
        """
        valid_vector = [self.choice([0.0, 1.0, 1.0, -1.0]) for _ in range(4)] + [
            0.0
        ] * 60
        invalid_vectors = [None, [], valid_vector[:3]]
        invalid_vectors += [
            [bad_value, *valid_vector[1:]] for bad_value in (None, math.nan, -math.inf)
        ]
        return self.choice(
            [valid_vector, [8 * x for x in valid_vector]] * 10 + invalid_vectors
        )
