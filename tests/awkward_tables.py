"""Small synthetic versions of all ten input tables, covering the edge cases their schemas allow.

Values are sampled from small pools so that ties, duplicates, nulls and conflicts occur in every
combination. The malformed JSON is intentional.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import hours_after_start

REGIONS = [
    "North",
    "North",
    "north",
    "North ",
    "all",
    "",
    None,
    "A/B=5%",
    "=none",
    "Ünder",
    "𝔘p",
]
NAMES = ["Arvia", "arvia", "Ärvia", "Zed", "", None, "N/A", "～", "𝔄", 'Say "hi", ok']
CURRENCY_CODES = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "aaa", "AA ", "", None]
LANGUAGE_CODES = [f"l{n:02}" for n in range(25)] + ["L00", "AAA", "", None]
HEADINGS = [
    "Country Name",
    "Official Country Name",
    "Capital",
    "Region",
    "Area",
    "Population",
]
HEADINGS += ["GINI", "Currencies", "Languages", "flag_url", "gini", "", None]
RUN_HOURS = {1: 0, 2: 12, 3: 47, 4: 60, 9: 60}

# Raw JSON values for each record field: valid values, values that cause the record to be rejected
# or an attribute to be dropped, and values that load but block their snapshot.
VALID_VALUES = {
    "name": [
        '{"common":"A","official":"The A"}',
        '{"common":"B\\u00e9\\" x"}',
        '{"official":""}',
    ],
    "flags": [
        '{"png":"a.png"}',
        '{"png":"The A"}',
        '{"png":""}',
        '{"png":null}',
        "{}",
        "{}",
    ],
    "capital": [
        '["X",7,"Y"]',
        "[null]",
        "[]",
        "null",
        "0",
        '""',
        "{}",
        f'["C{" " * 120}"]',
    ],
    "region": ['"North"', '"north"', '""', "null"],
    "area": ["1.005", "12", "1.5e3", "0.005", "9999999999.99", "null"],
    "population": ["0", "7", "3000000000", "null"],
    "gini": [
        '{"2019":31.555,"2010":40}',
        '{"2001":null,"1999":"x","99":5,"2002":101}',
        "false",
    ],
    "currencies": [
        '{"BBB":{"name":"Bee","symbol":"$"},"AAA":{}}',
        '{"AAA":{"name":"Ay"},"NEW":{"name":null},"BAD":"x","NIL":null,"ARR":[]}',
        '{"NEW":{"name":"Novel","extra":[1]}}',
        "{}",
    ],
    "languages": [
        '{"l01":"One","l00":""}',
        '{"l00":"Nil","new":"Neo","n":7,"t":true,"o":{}}',
        "{}",
    ],
    "Region": ["1", '"x"'],
}
REJECTED_VALUES = {
    "name": ["null", '"A"', '{"common":5}', '{"common":"A","common":"B"}'],
    "flags": ["null", "[]", '{"png":false}'],
    "capital": ['"Paris"', "[5]", "true", '{"a":1}'],
    "region": ["5", "[]"],
    "area": ['"5"', "true"],
    "population": ["5.0", "5e0", '"5"', "9223372036854775808"],
    "gini": ["30", "[1]", '{"2020":"x","2001":1}'],
    "currencies": ["null", "[]", '"x"', '{"AAA":{"symbol":1}}'],
    "languages": ["null", "[]", "0"],
}
BLOCKING_VALUES = {
    "ccn3": ['"2147483648"', '"04"', "4"],
    "region": [f'"{"r" * 51}"'],
    "area": ["0.004", "-1", "9999999999.995"],
    "population": ["-1"],
    "gini": ['{"2020":99.995}', '{"2020":-0.5}'],
    "currencies": ['{"PAD ":{"name":"Long"},"PAD":{"name":"Short"}}', '{"EURO":{}}'],
    "languages": ['{"pad  ":"Padded"}', f'{{"l00":"{"n" * 51}"}}'],
}
INVALID_KEYS = [
    '""',
    "null",
    "0",
    "-4",
    '" 4"',
    '"4\\n"',
    '"\\uff14"',
    "4.5",
    "true",
    '["4"]',
]
MALFORMED_RECORDS = [
    None,
    "",
    "null",
    "7",
    '"{}"',
    "[{}]",
    '{"ccn3":"001"',
    "{'a':1}",
    '{"ccn3":"9"} x',
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    codes = [*range(1, 40), 1, 1, 1, 1, None, None, -3, 2**40]

    def generate_rows(count, make_row):
        rows = [make_row(index) for index in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def make_country(_):
        amounts = [
            Decimal(value) for value in ("0", "-1.50", "7.25", "7.25", "99.99")
        ] + [None]
        if rng.random() < 0.25:
            return (
                pick(codes),
                "Twin",
                None,
                pick([None, "N/A"]),
                "North",
                None,
                None,
                5,
                None,
            )
        texts = (
            pick(NAMES),
            pick(NAMES),
            pick(NAMES),
            pick(REGIONS),
            pick(["a", "b", None]),
        )
        return (
            pick(codes),
            *texts,
            pick(amounts),
            pick([None, -1, 0, 5, 2**40]),
            pick(amounts),
        )

    def make_browse_request(request_id):
        state = (
            pick([*REGIONS, "all", "all", "none"]),
            pick(HEADINGS),
            pick([True, False, None]),
        )
        selected = pick(
            [None, [], [None, 1], [-1], [0], [1, 0], [4], [20], [2**31 - 1]]
        )
        page = pick([None, -1, 0, 0, 1, 2, 2**31 - 1])
        return (request_id, _random_timestamp(rng), *state, page, selected)

    def make_delete_request(request_id):
        keys = (pick(codes), pick(CURRENCY_CODES), pick(LANGUAGE_CODES))
        requested_at = hours_after_start(pick([1, 2]))
        return (
            request_id,
            requested_at,
            *(key if rng.random() < 0.3 else None for key in keys),
        )

    return {
        "country_feed": _random_feed(rng),
        "fetch_responses": _random_responses(rng),
        "snapshot_schedule": [
            (snapshot, hours_after_start(hour)) for snapshot, hour in RUN_HOURS.items()
        ],
        "countries": generate_rows(45, make_country),
        "currencies": generate_rows(
            9, lambda _: (pick(CURRENCY_CODES), pick(NAMES), pick(["$ ", None]))
        ),
        "languages": generate_rows(35, lambda _: (pick(LANGUAGE_CODES), pick(NAMES))),
        "countries_currencies": generate_rows(
            50, lambda _: (pick(codes), pick(CURRENCY_CODES))
        ),
        "countries_languages": generate_rows(
            90, lambda _: (pick(codes), pick(LANGUAGE_CODES))
        ),
        "browse_requests": generate_rows(300, make_browse_request),
        "delete_requests": generate_rows(14, make_delete_request),
    }


def _random_timestamp(rng):
    jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 999_999, 1_000_000]))
    return hours_after_start(rng.choice([0, 12, 24, 47, 59, 60, 72, 200])) + jitter


def _random_record(rng, blocking_rate):
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_RECORDS)
    fields = {
        name: rng.choice(values)
        for name, values in VALID_VALUES.items()
        if rng.random() < 0.6
    }
    fields["ccn3"] = f'"{rng.randrange(45):03}"'
    for pool, rate in (
        (REJECTED_VALUES, 0.3),
        ({"ccn3": INVALID_KEYS}, 0.1),
        (BLOCKING_VALUES, blocking_rate),
    ):
        if rng.random() < rate:
            name = rng.choice(list(pool))
            fields[name] = rng.choice(pool[name])
    members = rng.sample(
        [f'"{name}" :\n{value}' for name, value in fields.items()], len(fields)
    )
    return "{" + ",".join(members) + "}"


def _random_feed(rng):
    blocking_rates = {1: 0, 2: 0.08, 4: 0, 5: 0.6, 7: 0.05, 9: rng.choice([0, 0.5])}
    snapshots = [rng.choice(list(blocking_rates)) for _ in range(500)]
    rows = [
        (
            3 * index,
            snapshot,
            _random_timestamp(rng),
            _random_record(rng, blocking_rates[snapshot]),
        )
        for index, snapshot in enumerate(snapshots)
    ]
    rows += [(-1, 8, hours_after_start(70), "only junk"), *rng.choices(rows, k=60)]
    rows += [
        (5000 + snapshot, snapshot, hours_after_start(1), '{"ccn3":"777"}')
        for snapshot in blocking_rates
    ]
    return rng.sample(rows, len(rows))


def _random_responses(rng):
    def make_page_body():
        records = [_random_record(rng, 0) for _ in range(rng.choice([0, 3, 20]))]
        elements = [record for record in records if record not in MALFORMED_RECORDS]
        elements += rng.choice(
            [[], ["null", "7", "true", "[]", '"{\\"ccn3\\":\\"555\\"}"']]
        )
        return " [" + ",\r\n".join(elements) + "]\n"

    failures = [
        (None, None),
        (500, "[]"),
        (200, ""),
        (200, "{}"),
        (200, "[1,"),
        (200, "[] []"),
    ]
    responses = [
        (n, rng.choice([1, 1, 1, 2]), 200, make_page_body())
        for n in (-2, 0, 1, 1, 5, 9, 9)
    ]
    responses += [(rng.choice([0, 5, 9]), 1, *failure) for failure in failures]
    responses = rng.sample(responses, len(responses))
    return [
        (response_id, page_no, attempt, hours_after_start(0), status, body)
        for response_id, (page_no, attempt, status, body) in enumerate(responses)
    ]
