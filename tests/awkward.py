"""A small random dataset dense in edge cases: ties, key collisions, nulls and orphaned references.

All of the data, including the corrupted text, is synthetic.
"""

from datetime import date
from random import Random

NAMES = [
    "Cable",
    "cable",
    " CABLE ",
    "Cable\t",
    "Cabel",
    "Ångström Hub",
    "ångström hub",
    "",
]
NAMES += [
    "限定",
    "Phone",
    "usb-c 4K",
    'Screen 27"',
    "Product Name",
    "\U0001f50c plug",
    "Ａ plug",
]
PRICES = ["10.00", "12.00", "12.50", "0.00", "99999999.99"]
MOMENTS = [
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00.250000",
    "2023-11-05 01:30:00.750000",
]
MOMENTS += [
    "2023-10-01 00:00:00",
    "2023-12-31 23:59:59",
    "2022-11-05 08:00:00",
    "1970-01-01",
]
MOMENTS += ["0001-01-01", "9999-12-31 23:59:59.999999"]
ADDRESSES = [
    "1 A St, Town, KV 04010",
    " 1 a st,Town, kv 04010 ",
    "1 A St, Town, KV 04011",
    "2 B St, TOWN, KV 04010, Mainland",
    "2 B St, Åby, BR 09910",
    "3 C St,\nrear, BR 09910",
    ", , KV 04010",
    "1 A St,Town,KV 04010",
    "1 A St, Unit 4, Town, KV 04010",
    "1 A St, Town, KV",
    "",
]
DAYS = [date(2022, 11, 5), date(2023, 3, 12), date(2023, 10, 1), date(2023, 11, 5)]
DAYS += [date(2023, 11, 6), date(2023, 12, 31)]
LOCATIONS = [
    ("KV", "KV", 3, None),
    ("BR", "br", 3, None),
    ("KV04010", "KV 04010", 2, "KV"),
    ("BR09910", "BR 09910", 2, None),
    ("KV04010C7", "Town, KV 04010", 1, "KV04010"),
    ("KV04010C10", " TOWN, KV 04010", 1, "KV04010"),
    ("BR09910C1", "Åby, BR 09910", 1, "BR09910"),
    ("KV04010C7S9", "1 A St, Town, KV 04010", 0, "KV04010C7"),
    ("KV04010C7S10", "1 A ST, Town, KV 04010", 0, "KV04010C7"),
    ("KV04010C10S1", "9 Z St, Town, KV 04010", 0, "KV04010C10"),
    ("KV04011C1S1", "5 Lost St, Gone, KV 04011", 0, "KV04011C1"),
    ("BR09910C1S2", "2 B St, Åby, BR 09910", 0, "BR09910C1"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice
    periods = sorted({member for day in DAYS for member in _period_members(day)})
    day_ids = [member[0] for member in periods if member[2] == 0]
    location_ids = [row[0] for row in LOCATIONS if row[2] == 0] + [
        "KV04011C1S11",
        "KV04010",
    ]
    product_ids = ["PID_0001", "PID_0002", "PID_9999", "PID_10000"]
    product_keys = [f"PK_{number}" for number in rng.sample(range(9990, 10020), 14)]
    nodes = [
        None,
        None,
        "Y2023",
        "Q20230204",
        day_ids[0],
        "KV",
        "kv",
        "KV04010C7",
        location_ids[0],
    ]

    def make_fact() -> tuple:
        ids = pick([None, 1, 2, rng.randrange(99)]), pick([*product_ids, "PID_0404"])
        dimension_ids = pick(location_ids), pick(
            [*day_ids, "D202301010230", "D202402041231"]
        )
        return (
            *ids,
            *dimension_ids,
            pick([-1, 1, 2]),
            pick([None, "10.00", "-10.00", "24.00"]),
        )

    def make_order() -> tuple:
        measures = pick([-1, 0, 1, 2, 2**31 - 1]), pick(PRICES)
        return (
            pick([None, 1, 2]),
            pick(NAMES),
            *measures,
            pick(MOMENTS),
            pick(ADDRESSES),
        )

    def make_product_version(key: str) -> tuple:
        attributes = pick([None, *NAMES[:10]]), pick([None, *PRICES]), pick(MOMENTS)
        return key, pick(product_ids), *attributes, pick("YN"), pick("IU")

    def make_edit(edit_id: int) -> tuple:
        target = pick([None, *NAMES]), pick([None, "PK_0404", *product_keys])
        edit_type = pick(["add", "change", "change", "correct"])
        return edit_id, edit_type, *target, pick([None, *PRICES]), pick(MOMENTS)

    stored_facts = list(dict.fromkeys(make_fact() for _ in range(300)))
    lines = _with_duplicates(rng, [_random_order_line(rng) for _ in range(250)])
    return {
        "inbox_files": _random_files(rng),
        "landing_rows": [
            (seq, pick([1, 2, 5]), pick(["a.csv", "b.csv"]), *line)
            for seq, line in zip(rng.sample(range(-500, 5000), len(lines)), lines)
        ],
        "staged_orders": _with_duplicates(rng, [make_order() for _ in range(150)]),
        "stored_facts": stored_facts,
        "pending_facts": _with_duplicates(
            rng, [make_fact() for _ in range(150)] + stored_facts[:30]
        ),
        "stored_products": [make_product_version(key) for key in product_keys],
        "stored_locations": LOCATIONS,
        "stored_periods": [
            m for m in periods if m[0] not in ("HY202301", "D202302041106")
        ],
        "catalog_edits": [
            make_edit(edit_id) for edit_id in rng.sample(range(1000), 120)
        ],
        "slice_requests": [
            (
                request_id,
                pick(nodes[:5]),
                pick([None, None, *nodes[5:]]),
                pick([None, "PID_0001"]),
            )
            for request_id in range(25)
        ],
        "member_requests": [
            (
                request_id,
                pick(["time", "location"]),
                pick([None, -1, 0, 1, 3, 4]),
                pick(nodes),
            )
            for request_id in range(60)
        ],
    }


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rng.sample(rows + rng.choices(rows, k=40) + rows[:1] * 30, len(rows) + 70)


def _random_order_line(rng: Random) -> tuple:
    def sample(common_values: list, edge_cases: list):
        return rng.choice(
            [None, "", *edge_cases] if rng.random() < 0.06 else common_values
        )

    prices = ["10", "10.00", "010.0", "12.5", "1.005", ".5", "5."]
    dates = [
        "03/12/23 02:30",
        "11/5/2023 1:30:07",
        "12/31/23",
        "1/1/70 0:0",
        " 1/1/69 ",
    ]
    return (
        sample(
            ["7", "007", " 7", "-3", str(rng.randrange(200))],
            ["Order ID", "1.0", "9" * 19],
        ),
        sample(NAMES, ["product name"]),
        sample(["1", "1", "2", "0", "+01"], ["two", "2147483648", "1\n"]),
        sample(prices, ["$1", "1e2", "99999999.995"]),
        sample(
            dates, ["02/30/23", "1/1/23 24:00", "1/1/0000", "2023-01-01", "ORDER DATE"]
        ),
        sample(ADDRESSES[:6] * 2 + ADDRESSES, ["x" * 256]),
    )


def _random_files(rng: Random) -> list[tuple]:
    def format_csv_field(text: str | None) -> str:
        if text is None:
            return ""
        needs_quotes = (
            text == "" or any(char in text for char in ',"\n') or rng.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def make_csv_record() -> str:
        fields = [format_csv_field(text) for text in _random_order_line(rng)]
        return ",".join(
            rng.choice([fields] * 12 + [fields[:5], fields + [""], [], [" "]])
        )

    files = [("empty.csv", ""), ("_header only.csv", "Order ID,Product\n")]
    for name in ["a.csv", "a.csv", "b: süd+50%.csv", "c/d.csv.gz", "é" * 200]:
        eol = rng.choice(["\n", "\r\n"])
        records = rng.choices([make_csv_record() for _ in range(25)], k=30)
        files.append(
            (name, "\ufeffheader" + eol + eol.join(records) + rng.choice(["", eol]))
        )
    files += rng.choices(files, k=3)
    return [
        (file_id, rng.choice([2, 10]), name, len(text.encode()), text)
        for file_id, (name, text) in zip(rng.sample(range(-5, 120), len(files)), files)
    ]


def _period_members(day: date) -> list[tuple]:
    numbers = [(day.month + 5) // 6, (day.month + 2) // 3, day.month, day.day]
    members = [(f"Y{day.year}", str(day.year), 4, None)]
    digits = str(day.year)
    for prefix, unit, number in zip(
        "HY Q MO D".split(), "half quarter month day".split(), numbers
    ):
        parent_id, description, level, _ = members[-1]
        digits += f"{number:02d}"
        description += f", {unit} {number:02d}"
        members.append((prefix + digits, description, level - 1, parent_id))
    return members
