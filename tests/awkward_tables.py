"""Small edge-case tables with ties, nulls, duplicates and hot keys.

All reviews, ids and paths are synthetic, and the malformed lines are intentional.
"""

import json
from datetime import timedelta
from math import inf, nan
from random import Random

from tests.helpers import NEW_YEAR

STOP_WORDS = [
    "the",
    "was",
    "a",
    "not",
    "don't",
    "no",
    "it's",
    "${env:x}",
    "back\\slash",
]

# Hash slots of common words with 2048 features.
SLOTS = {"good": 792, "bad": 2020, "soup": 1990, "slow": 1083, "": 1372}

# The word that predicts each rating in the learnable reviews.
SENTIMENT_WORDS = {1: "awful", 2: "bad", 3: "fine", 4: "good", 5: "superb"}

TEXTS = [
    "",
    " ",
    " \t\r\n",
    "the",
    "The was A",
    "  The  Food was NOT good \t ",
    "not",
    "not  good",
    "don't not no good isn't bad don’t go",
    "a b c\x0bd\x0ce　f\x1cg\x85h",
    "CAFÉ FINE Straße ЖУК 良い 🍕 ￿",
    "the, (the) it's ${env:x} back\\slash",
    "soup " * 700,
    "good\n",
]

LINES = [
    "",
    " \t ",
    "\x0b",
    "17",
    "null",
    '"text"',
    "{}",
    "[]",
    '[{"text": "in a list", "stars": 5}]',
    '{"text": "cut off", "stars": 5',
    '{"text": "trailing", "stars": 5} garbage',
    '{"text": "one", "stars": 5}{"text": "two", "stars": 5}',
    '{"text": "one", "stars": 5},{"text": "two", "stars": 5}',
    '{"text": "bracket", "stars": 5}]',
    '{"text": "comma", "stars": 5,}',
    "{'text': 'single quotes', 'stars': 5}",
    '{"text": "raw\ttab", "stars": 5}',
    '{"text": "bad \\q escape", "stars": 5}',
    '{"text": "bare", "stars": NaN}',
    '{"text": "leading zero", "stars": 05}',
    ' {"stars" : 4 , "text" : "padded", "review_id" : "r1"} ',
    '{"Text": "wrong case", "stars": 5}',
    '{"text": "first", "stars": 1, "text": "last", "stars": "2", "review_id": "r2"}',
    '{"text": "then null", "stars": 1, "text": null}',
    '{"reply": {"text": "nested", "stars": 1, "stars": 2}, "stars": 3}',
    '{"te\\u0078t": "\\u00e9 \\"q\\" \\\\ \\ud83c\\udf55\\n", "stars": 3, "": 1, "end": false}',
    '{"review_id": 608667408420, "text": 12, "stars": 4.5}',
    '{"review_id": true, "text": ["a", {"b" : null}], "stars": 1e0}',
    '{"review_id": null, "text": "", "stars": -0.0}',
    '{"text": "", "stars": 0}',
    '{"review_id": "null", "text": "", "stars": "0"}',
    *(
        f'{{"review_id": "s", "text": "x", "stars": {stars}}}'
        for stars in (
            *(
                "null",
                "true",
                "[5]",
                "{}",
                '""',
                '"five"',
                '"NaN"',
                '"Infinity"',
                '"1e999"',
            ),
            *(
                '"3,5"',
                '"4d"',
                '"0x4"',
                '"\\t4"',
                '"4\\n"',
                '" 3 "',
                '"+4"',
                '".5"',
                '"2."',
                "7",
            ),
        )
    ),
]

ARGUMENTS = [
    [],
    ["in"],
    ["in", "out"],
    ["", ""],
    ["in", None],
    ["in", "out", None],
    ["in", "out", "+64", "5e-1", "0", "1", "-9223372036854775808"],
    ["in", "out", "007", ".9", "30"],
    ["in", "out", "1", "0.5", "8", "20", "42", "extra"],
    ["in", "out", "1", "0.5", "8", "20", "9223372036854775808"],
    ["in", "out", "1", "0.5", "8", "0"],
    *(
        ["in", "out", num_features]
        for num_features in ("0", "-1", "2147483648", "8.0", " 8", "8\n", "٨", "")
    ),
    *(
        ["in", "out", "8", fraction]
        for fraction in ("0", "1", "NaN", "0.5f", "80%", "0.5 ")
    ),
    *(["in", "out", "8", "0.5", depth] for depth in ("-1", "31")),
]


def make_fixed_tables() -> dict[str, list]:
    """Build stop word and saved model rows, with thresholds that equal feature values exactly."""
    rng = Random(1)
    slots = list(SLOTS.values())
    nodes = []

    def build_subtree(model: str, tree_no: int, node_no: int, depth: int) -> None:
        is_leaf = depth == 0 or (node_no > 3 and rng.random() < 0.25)
        threshold = rng.choice([0.0, 0.0, 0.25, 0.5, 0.5, 1.0, -1.0, None])
        split = (None, None) if is_leaf else (rng.choice(slots), threshold)
        nodes.append((model, tree_no, node_no, *split, rng.randrange(24) / 4))
        if not is_leaf:
            build_subtree(model, tree_no, 2 * node_no, depth - 1)
            build_subtree(model, tree_no, 2 * node_no + 1, depth - 1)

    build_subtree("dt", 0, 1, 3)
    for tree_no, depth in enumerate((8, 0, 2, 4)):
        build_subtree("rf", tree_no, 1, depth)
    unreachable_node = ("rf", 1, 2, None, None, 9.0)
    return {
        "stop_words": [(word,) for word in STOP_WORDS],
        "model_slots": [
            (slot, 0.0 if slot == SLOTS["slow"] else 0.5) for slot in range(2048)
        ],
        "model_nodes": [*nodes, unreachable_node],
    }


def make_all_tables() -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(2)
    reviews = _make_reviews(rng)
    return make_fixed_tables() | {
        "reviews": reviews,
        "review_lines": _make_review_lines(rng, reviews),
        "predictions": _make_predictions(rng),
        "runs": _make_runs(rng),
        "run_metric_lines": _make_metric_lines(rng),
    }


def make_learnable_reviews(num_reviews: int) -> list[dict]:
    """Generate reviews across three years whose text correlates with stars, with edge cases."""
    rng = Random(3)

    def make_review(index: int) -> dict:
        stars = _random_stars(rng)
        words = [SENTIMENT_WORDS.get(stars, "odd")] * 3 + [
            *SENTIMENT_WORDS.values(),
            "soup",
            "the",
            "not",
            "",
        ]
        text = " ".join(rng.choices(words, k=rng.randrange(2, 20)))
        return {
            "record_no": 3 * index,
            "review_id": _random_review_id(rng),
            "stars": stars,
            "text": rng.choice([*TEXTS, None]) if rng.random() < 0.1 else text,
            "posted_at": NEW_YEAR
            - timedelta(rng.choice([0, 366]), 0, rng.randrange(2)),
            "received_at": NEW_YEAR,
        }

    return [make_review(index) for index in range(num_reviews)]


def make_learnable_lines(num_reviews: int) -> list[str]:
    """Generate learnable reviews as JSON Lines."""
    return list(map(_to_json_line, make_learnable_reviews(num_reviews)))


def _to_json_line(review: dict) -> str:
    return json.dumps({key: review[key] for key in ("review_id", "text", "stars")})


def _random_review_id(rng: Random) -> str | None:
    edge_cases = [
        None,
        "",
        "R1",
        ' a,"b" ',
        "x\ny\r\nz\\",
        "#c",
        "review_id",
        "é",
        "🍕",
        "￿",
    ]
    return rng.choice(edge_cases) if rng.random() < 0.1 else f"r{rng.randrange(120)}"


def _random_stars(rng: Random) -> float | None:
    edge_cases = [None, nan, inf, -inf, 0.0, 2.5, 3.7, 6.0]
    return rng.choice(
        edge_cases if rng.random() < 0.15 else [1.0, 2.0, 3.0, 4.0, 5.0, 5.0]
    )


def _make_reviews(rng: Random) -> list[dict]:
    words = [*SLOTS, "Good", "not", "the", "no", "tasty", "cold"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(300)]
    timestamps = [
        NEW_YEAR - timedelta(days=days, microseconds=micros)
        for days in (0, 31, 61, 184, 366, 731, 20_089)
        for micros in (0, 1)
    ]
    return [
        {
            "record_no": 7 * index - 100,
            "review_id": "hot" if index % 3 == 0 else _random_review_id(rng),
            "business_id": rng.choice(["hot", "hot", "b", "B", "", None]),
            "stars": _random_stars(rng),
            "text": text,
            "posted_at": rng.choice([*timestamps, None]),
            "received_at": rng.choice(timestamps),
        }
        for index, text in enumerate(
            [*TEXTS, *TEXTS, *texts, *[None] * 10, *TEXTS, "good soup"]
        )
    ]


def _make_review_lines(rng: Random, reviews: list[dict]) -> list[tuple]:
    sampled_lines = map(_to_json_line, rng.sample(reviews, 150))
    duplicates = ['{"review_id": "copy", "text": "good soup", "stars": 5}'] * 120
    lines = [*LINES, *LINES, *sampled_lines, *duplicates]
    line_numbers = rng.sample(range(-(2**61), 2**61), len(lines))
    return [
        (line_no, rng.choice(["a.json", "b.json"]), line)
        for line_no, line in zip(line_numbers, lines)
    ]


def _make_predictions(rng: Random) -> list[tuple]:
    def make_row(run_id: int, model: str, review_id: str | None) -> tuple:
        edge_cases = [
            None,
            nan,
            inf,
            -0.5,
            0.0,
            -0.0,
            5.7,
            1.4999999999999998,
            0.1 + 0.2,
            1e-7,
        ]
        prediction = rng.choice(
            [rng.choice(edge_cases), rng.uniform(1, 5), *[rng.randrange(2, 11) / 2] * 3]
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 2, 3, 500]), microseconds=rng.randrange(2)
        )
        return (
            run_id,
            model,
            review_id,
            _random_stars(rng),
            prediction,
            NEW_YEAR - delay,
        )

    models = ["dt", "rf", "dt", "rf", "dt_class", "rf_class", "a/b=c"]
    rows = [
        make_row(
            rng.choice([1, 1, 2, 3, 4, 999]), rng.choice(models), _random_review_id(rng)
        )
        for _ in range(1200)
    ]
    rows += [make_row(1, model, "hot") for model in ["dt"] * 400 + ["rf"] * 60]
    rows += [make_row(2, model, "hot") for model in ["dt"] * 2 + ["rf"] * 400]
    rows += [make_row(5, "dt", "only the tree") for _ in range(400)]
    rows += [make_row(run_id, "rf", "r1") for run_id in range(6, 90)]
    return rows + rng.sample(rows, 100)


def _make_runs(rng: Random) -> list[tuple]:
    return [
        (
            run_id,
            NEW_YEAR + timedelta(days=rng.randrange(12)),
            rng.choice([None, 0, 2, 2, 5, 10]),
            ARGUMENTS[run_id % len(ARGUMENTS)],
        )
        for run_id in range(1, 200 + len(ARGUMENTS))
    ]


def _make_metric_lines(rng: Random) -> list[tuple]:
    def random_value() -> str:
        edge_cases = [
            "",
            "NaN",
            "1,07",
            " 1",
            "1e999",
            "1d",
            "-2",
            "0",
            "+1.5E1",
            ".5",
            "1=2",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.1
            else str(rng.randrange(1, 30) / 4)
        )

    def make_attempt_lines() -> list[str]:
        counts = ["12", "12", "12", "007", "+1", "1.0", "9223372036854775808"]
        lines = [
            f"input={rng.choice(['lake/market=1', 'lake/market=1', 'other', ''])}",
            f"reviews={rng.choice(counts)}",
            f"numFeatures={rng.choice(['8', '8', '08'])}",
            *("trainFraction=0.8", "maxDepth=8", "numTrees=20"),
            *(
                f"{model}_{metric}={random_value()}"
                for model in ("dt", "rf")
                for metric in ("rmse", "train_seconds")
            ),
            rng.choice(
                ["", "# note", "dt_rmse", "DT_RMSE=0", " rf_rmse=0", "=", "inputs=x"]
            ),
            f"total_seconds={random_value()}",
        ]
        return [line for line in lines if rng.random() > 0.03]

    lines_by_run = {
        run_id: make_attempt_lines() + make_attempt_lines()[: rng.randrange(-12, 12)]
        for run_id in range(199)
    }
    lines_by_run[199] = ["no pair here"]
    rows = [
        (run_id, *line)
        for run_id, lines in lines_by_run.items()
        for line in enumerate(lines, 1)
    ]
    return rows + rng.sample(rows, 200)
