"""Generate small versions of all input tables, covering a wide range of edge cases and malformed data.

All names, contact details and addresses are synthetic, and the malformed strings are intentional.
Values are sampled from short lists so that ties, duplicates and boundary cases occur frequently.
"""

from __future__ import annotations

import json
import random

from facetloom.domain import FACETS
from tests.support.data import DAY, HOUR, MINUTE, SECOND, iso_to_micros

HOT_USER = 7
USERS = [*range(-1, 38), 3_000_000_000, 2**53 + 1, 2**63 - 1]

INVALID_JSON = [
    "",
    " ",
    "{oops",
    "NaN",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": 1} x',
    "{}{}",
    "{},1]",
    "{}]",
    '{"a":"\t"}',
    "01",
]
NON_OBJECT_JSON = [
    "null",
    "[7]",
    '"migrated"',
    "true",
    "12.50",
    '"{\\"email\\": \\"twice@wrapped.test\\"}"',
]
WRONG_TYPES = ["null", "7", "1.5", "true", '"true"', '["x"]', '{"x": 1}']

STREETS = [
    "x road",
    "X Road",
    " x  road\t",
    "x",
    "xy road",
    "Élm Street",
    "elm st",
    "San Jose Way",
    "𠮷 lane",
    "",
]
HOUSE_NUMBERS = ["3", "23", "93", "3 b", " 5A", ""]
CITIES = ["San Jose", "SAN JOSE ", "San Jose", "East San Jose", "Velmora", ""]
TIMESTAMP_STRINGS = [
    "2025-01-05T10:00:00Z",
    "2025-01-05T12:00:00+02:00",
    "2025-01-05T10:00:00.1234567Z",
    "2025-01-05T10:00:00-00:30",
    "2025-01-05T10:00:00+23:59",
    "1500-02-28T00:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-01-05T24:00:00Z",
    "2025-01-05 10:00:00Z",
    "2025-01-05T10:00:00",
    "2025-01-05T10:00:00Z\n",
]
EDGE_CASE_EMAILS = [
    "a@b",
    "a@.b",
    "a@..b",
    "a@b.",
    "@b.c",
    "a@@b.c",
    "a b@c.d",
    "é@ü.test",
    "",
]
EMAILS = ["ana@post.test", " Ana@Post.Test ", *EDGE_CASE_EMAILS]
TIMEZONES = [
    "Europe/Vienna",
    "America/Los_Angeles",
    "Asia/Kolkata",
    "Etc/GMT+5",
    "UTC",
    "CET",
    "europe/vienna",
    "A/B",
    "",
]
LONG_NAMES = ["Corvin Delacroix-Montgomery", "Corvin Delacroix-Montgomary"]
NAMES = ["Ana Bell", "ANA  BELL", "Anna Bell", "Bo Ülm𠮷", *LONG_NAMES, " "]
ANCHOR_TIMESTAMPS = [
    "2025-01-20",
    "2025-02-01",
    "2025-02-15",
    "2025-03-01",
    "2025-03-01T06",
    "2025-03-08T06",
    "2025-03-30",
]


def _to_json_strings(values):
    return [json.dumps(value) for value in values]


def _to_json_object(fields) -> str:
    return (
        "{" + ", ".join(f"{json.dumps(name)}: {value}" for name, value in fields) + "}"
    )


class _Generator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def user(self) -> int:
        return HOT_USER if self.chance(1 / 3) else self.choice(USERS)

    def maybe(self, value, probability: float = 0.9):
        return value if self.chance(probability) else None

    def moment(self) -> int:
        """Return an epoch time in microseconds at or near one of the jobs' timestamp parameters."""
        deltas = [
            0,
            0,
            1,
            -1,
            30 * SECOND,
            5 * MINUTE,
            10 * MINUTE,
            10 * MINUTE + 1,
            -HOUR,
            DAY,
            DAY + 1,
            -3 * DAY,
        ]
        return iso_to_micros(self.choice(ANCHOR_TIMESTAMPS)) + self.choice(deltas)

    def address(self) -> str:
        number = self.choice(HOUSE_NUMBERS)
        street = self.choice([*STREETS, "x raod", "xroad"])
        city = self.choice(CITIES)
        return self.choice(
            [
                f"{number} {street}, {city}, CA",
                f"{number} {street}, {city}, CA",
                f"{number} {street}, Apt 2, {city}, CA 95125",
                f"c/o Bo (back door), {number} {street} {city}",
                self.choice(["San Jose", "3 san jose w", "an jose", ",,", ""]),
            ]
        )

    def members(self, facet: str) -> list[tuple[str, str]]:
        flags = ["true", "true", "true", "false"]
        values_by_field = {
            "profile": {
                "id": ['"17"'],
                "name": _to_json_strings(NAMES),
                "full_name": _to_json_strings(NAMES),
                "email": _to_json_strings(
                    [self.choice(EMAILS), f"user{self.randrange(25)}@post.test"]
                ),
                "phone": _to_json_strings(
                    [
                        f"+1 (555) 010-{self.randrange(30)}",
                        f"1555010{self.randrange(30)}",
                        "12-34",
                    ]
                ),
                "dob": _to_json_strings(
                    [
                        "1990-04-23",
                        "2000-02-29",
                        "1900-02-29",
                        "1990-4-23",
                        "0000-01-01",
                        "1582-10-10",
                    ]
                ),
                "address": _to_json_strings([self.address()]),
                "zipcode": _to_json_strings(["95101", "00412", "00000", " ", "*"]),
            },
            "preferences": {
                "language": _to_json_strings(["en", "fr", "de", "es", "EN", "unknown"]),
                "timezone": _to_json_strings(TIMEZONES),
                "notification_channels": [
                    '["email", "sms"]',
                    '["push", "push"]',
                    '["fax", 1, "sms"]',
                    "[]",
                    "[null]",
                ],
                "notification_time": [
                    '["night", "morning", "night"]',
                    '["noon"]',
                    '[["evening"], "daytime"]',
                    "[]",
                ],
            },
            "privacy": {
                "gdpr_consent": flags,
                "marketing_consent": flags,
                "consent_timestamp": _to_json_strings(TIMESTAMP_STRINGS),
                "doNotSellMyDataConsent": _to_json_strings(["OPT_IN", "OPT_OUT"]),
            },
            "compliance": {
                "kyc_status": _to_json_strings(
                    ["pending", "verified", "verified", "failed", "Failed"]
                ),
                "aml_score": ["0", "100", "100.1", "-1", "41.70", "4.17e1", '"41.7"'],
                "last_checked": _to_json_strings(TIMESTAMP_STRINGS),
            },
        }[facet]
        fields = [
            (name, self.choice(WRONG_TYPES if self.chance(0.08) else values))
            for name, values in values_by_field.items()
            if self.chance(0.88)
        ]
        if fields and self.chance(0.2):
            name = self.choice(fields)[0]
            fields.append(
                (
                    self.choice([name, name.upper(), "", "a.b", "it's"]),
                    self.choice(WRONG_TYPES),
                )
            )
        self.shuffle(fields)
        return fields

    def document(self, facet: str) -> str:
        return (
            self.choice(INVALID_JSON + NON_OBJECT_JSON)
            if self.chance(0.1)
            else _to_json_object(self.members(facet))
        )

    def facet_member(self, facet: str) -> str:
        """Return a facet value for a row or event: a JSON-encoded string, a nested object, or a non-object value."""
        variants = [
            json.dumps(self.document(facet)),
            _to_json_object(self.members(facet)),
            self.choice(NON_OBJECT_JSON),
        ]
        return self.choices(variants, [5, 4, 1])[0]

    def user_member(self, user_id: int) -> str:
        edge_cases = [
            f'"0{user_id}"',
            f'" {user_id}"',
            f'"u-{user_id}"',
            "null",
            "true",
            "[7]",
            "7.0",
            "7.5",
            str(2**63),
            '""',
        ]
        return self.choices(
            [str(user_id), f'"{user_id}"', self.choice(edge_cases)], [7, 2, 1]
        )[0]

    def row(self, facet: str, user_id: int) -> str:
        timestamps = [str(self.moment())] * 12 + [
            "null",
            '"1"',
            "1.5",
            "-5",
            str(2**62),
            "253402300799999999",
        ]
        fields = [
            (name, self.user_member(user_id))
            for name in self.choice([["user_id"], ["id"], ["id", "user_id"], []])
        ]
        fields += (
            self.members(facet)
            if self.chance(0.1)
            else [(facet, self.facet_member(facet))]
        )
        return _to_json_object([*fields, ("updated_at", self.choice(timestamps))])

    def payload(self, valid_json: str) -> str | None:
        return self.choices(
            [
                valid_json,
                f" {valid_json}\n",
                None,
                self.choice(INVALID_JSON + NON_OBJECT_JSON),
            ],
            [15, 1, 3, 2],
        )[0]

    def places(self, count: int) -> list[tuple[int, int]]:
        """Sample distinct (shard, offset) pairs. A user's records span shards, and offsets repeat across shards."""
        return self.sample(
            [(shard, offset) for shard in range(3) for offset in range(-5, count // 2)],
            count,
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        self.shuffle(rows)
        return rows

    def facet_changes(self) -> list:
        rows = []
        for facet, suffix, count in [
            *((facet, "", 260) for facet in FACETS),
            ("profile", "_old_profile", 20),
        ]:
            for shard, offset in self.places(count):
                user_id = self.user()
                topic = f"user_domain.public.user_{facet}{suffix}"
                rows.append(
                    (
                        user_id,
                        topic,
                        shard,
                        offset,
                        self.moment(),
                        self.payload(self.row(facet, user_id)),
                    )
                )
        return self.with_repeats(rows)

    def change_envelopes(self) -> list:
        rows = []
        for sequence in range(0, 600, 2):
            facet, user_id = self.choice(FACETS), self.user()
            after = (
                self.row(facet, user_id)
                if self.chance(0.85)
                else self.choice(["null", json.dumps("{}")])
            )
            operation = self.choice(
                ['"c"', '"u"', '"u"', '"r"', '"d"', '"m"', '"U"', "null"]
            )
            envelope = self.choices(
                [
                    _to_json_object([("after", after), ("op", operation)]),
                    self.row(facet, user_id),
                ],
                [5, 1],
            )[0]
            table = (
                f"public.user_{facet}"
                if self.chance(0.9)
                else self.choice(["PUBLIC.USER_PROFILE", "public.audit"])
            )
            rows.append(
                (sequence, table, self.maybe(user_id, 0.95), self.payload(envelope))
            )
        return self.with_repeats(rows)

    def business_events(self) -> list:
        # Several serializations of the same state, plus a similar-looking but different state.
        serializations = [
            '{"aml_score": 100, "n": [1.5e-7, 2e10, "1.0E5"], "s": "é"}',
            '{"s":"\\u00e9","n":[0.00000015,20000000000,"1.0E5"],"aml_score":1e2}',
            json.dumps(
                '{"aml_score": 100.0, "n": [15e-8, 2.0E+10, "1.0E5"], "s": "é"}'
            ),
            '{"aml_score": 100, "n": [1.5e-7, 2e10, "100000"], "s": "é"}',
        ]
        rows, state_by_user = [], {}
        for shard, offset in sorted(
            self.places(520), key=lambda position: position[::-1]
        ):
            user_id = self.user()
            if user_id not in state_by_user or self.chance(0.6):
                state_by_user[user_id] = [
                    (facet, self.facet_member(facet))
                    for facet in FACETS
                    if self.chance(0.9)
                ]
            if user_id in (1, 2):
                state_by_user[user_id] = [
                    ("compliance", self.choice(serializations)),
                    *self.choice([[], [("privacy", "null")]]),
                ]
            fields = [
                (
                    "user_id" if self.chance(0.95) else "User_Id",
                    self.user_member(user_id),
                ),
                *state_by_user[user_id],
            ]
            key_fields = self.choice([["user_id"], ["id"], ["user_id", "id"]])
            key = _to_json_object(
                (name, self.user_member(user_id)) for name in key_fields
            )
            rows.append(
                (
                    offset,
                    shard,
                    self.moment(),
                    self.payload(key),
                    self.payload(_to_json_object(fields)),
                )
            )
        # Shard 3 contains only old records; all other shards start with old records.
        old_timestamp = iso_to_micros("2025-01-02")
        old_rows = [
            (offset, shard, old_timestamp, None, '{"user_id": 5}')
            for shard in range(4)
            for offset in (-9, -8)
        ]
        return self.with_repeats(rows + old_rows)

    def feature(self) -> str:
        values_by_field = {
            "number": [*_to_json_strings(HOUSE_NUMBERS), "23", "-3", "3.0"],
            "street": _to_json_strings(STREETS),
            "city": _to_json_strings(CITIES),
            "region": _to_json_strings(["CA", "ca", "CA", " CA"]),
            "postcode": [
                *_to_json_strings(["95101", " 95102 ", "00412", "k1A", ""]),
                "95103",
            ],
        }
        properties = [
            (name, self.choice(WRONG_TYPES if self.chance(0.04) else values))
            for name, values in values_by_field.items()
            if self.chance(0.96)
        ]
        point = self.choices(
            [f"[{self.random():.3f}, -{self.randrange(2)}]", "[1, 2, 3]", '[1, "2"]'],
            [8, 1, 1],
        )[0]
        feature_json = _to_json_object(
            [
                ("properties", _to_json_object(properties)),
                ("geometry", _to_json_object([("coordinates", point)])),
            ]
        )
        return self.choices(
            [feature_json, '{"properties": [1]}', "{}", "null"], [30, 1, 1, 1]
        )[0]

    def address_collections(self) -> list:
        files = [
            '{\n"features": [\n'
            + ",\n".join(self.feature() for _ in range(150))
            + "\n]}"
            for _ in range(7)
        ]
        files += [files[0][:-40], '{"features": {}}', '{"features": []}', "[]", "{}"]
        return list(zip(self.sample(range(50), len(files)), files))

    def wide_updates(self) -> list:
        column_names = [*FACETS, "auth", "internal_metadata", "Auth", None]
        rows = [
            (
                sequence,
                self.user(),
                self.moment(),
                self.choices(["update", "delete", "UPDATE"], [12, 2, 1])[0],
                *(
                    self.maybe(
                        self.choice([f'{{\n "n": {sequence}}}', "", "{oops"]), 0.25
                    )
                    for _ in range(6)
                ),
                self.maybe(self.sample(column_names, self.randrange(4)), 0.3),
            )
            for sequence in range(300)
        ]
        return self.with_repeats(rows)

    def policy_answers(self) -> list:
        consent_values = ['"OPT_IN"', '"OPT_OUT"', '"OPT_OUT"', '""', "1"]
        status_codes = [200, 200, 200, 500, None]
        response_bodies = [
            _to_json_object([("doNotSellMyDataConsent", value)])
            for value in consent_values
        ]
        return [
            (
                sequence,
                self.user(),
                self.moment(),
                self.choice(status_codes),
                self.payload(self.choice(response_bodies)),
            )
            for sequence in range(110)
        ]

    def user_activity(self) -> list:
        activity_types = [
            "login",
            "login",
            "conversion_initiated",
            "conversion_completed",
            "marketing_sent",
            "LOGIN",
            None,
        ]
        rows = [
            (
                activity_id,
                self.maybe(self.choices([self.user(), 99], [30, 1])[0]),
                self.choice(activity_types),
                self.maybe(self.choice([1, self.randrange(40), self.randrange(40)])),
                self.maybe("sms", 0.3),
                self.maybe(self.moment()),
                self.moment(),
            )
            for activity_id in range(900)
        ]
        return self.with_repeats(rows)

    def facet_table(self, facet: str) -> list:
        rows = [
            (user_id, self.document(facet), self.maybe(self.moment()))
            for user_id in USERS
            if self.chance(0.88)
        ]
        if facet == "profile":
            duplicate_profiles = [
                {"name": name, "address": "3 x road, San Jose, CA"}
                for name in NAMES * 2
            ]
            rows += [
                (100 + index, json.dumps(profile), None)
                for index, profile in enumerate(duplicate_profiles)
            ]
            rows += [
                (200 + index, json.dumps({"address": self.address()}), None)
                for index in range(120)
            ]
        return rows


def build(seed: int) -> dict[str, list]:
    """Generate all input tables as lists of tuples. The output is deterministic for a given seed."""
    generator = _Generator(seed)
    lines = [generator.feature() for _ in range(220)] + INVALID_JSON
    return {
        **{f"user_{facet}": generator.facet_table(facet) for facet in FACETS},
        "facet_changes": generator.facet_changes(),
        "change_envelopes": generator.change_envelopes(),
        "business_events": generator.business_events(),
        "address_lines": list(zip(generator.sample(range(900), len(lines)), lines)),
        "address_collections": generator.address_collections(),
        "wide_updates": generator.wide_updates(),
        "policy_answers": generator.policy_answers(),
        "user_activity": generator.user_activity(),
    }
