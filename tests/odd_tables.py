"""Small edge-case input tables. All values are synthetic, and some are deliberately malformed."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from postlake.schemas import INPUT_SCHEMAS
from tests.support import make_arrow_table, make_label_event, make_raw_post
from tests.workbooks import workbook

SHEET_SCHEMA = (
    "post_id string, annotator string, subreddit string, topic string, stance string, "
    "`tone (v2.1)` string, stance_details string, notes string, created_at string"
)
WORDS = "garden Gardens soil SOIL the and of running runs café 庭園 32gb skies don't help x²".split()
IDS = [f"p{n}" for n in range(150)] + [
    "P1",
    "p1 ",
    " p1",
    "007",
    "o'neil",
    "é",
    "𝒳",
    "￮",
]
TIMES = [
    None,
    "2024-01-01",
    "2024-01-01 10:00",
    " 2024-01-31T23:30:00-05:30 ",
    "2024-03-10 02:30:00",
    "2024-02-29T00:00:00.120Z",
    "2024-04-02 10:00:00+02:00",
    "2096-01-01 00:00:00",
    "2023-02-29",
    "1700000000",
    "N/A",
]
NUMBERS = [
    None,
    "",
    "1",
    "7",
    "-12.5",
    " 12.0 ",
    "1.2e3",
    "1,204",
    "1.2k",
    "3000000000",
    "nan",
]
EMPTY_TEXTS = [
    None,
    "",
    "\xa0 ",
    "\t",
    " [Removed] ",
    "[deleted]",
    "null",
    "the of",
    '"|\\\r\n',
]


def write_tables(output_dir, tables, beside=None):
    """Write every input table from ``{name: rows}``, including any rows in directory ``beside``."""
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema or SHEET_SCHEMA)
        if beside:
            base_table = pq.read_table(f"{beside}/{name}.parquet")
            table = pa.concat_tables([base_table, table], promote_options="permissive")
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_tables():
    """Generate skewed inputs: one key or value covers about a third of each large table's rows."""
    rng = random.Random(7)
    choice = rng.choice

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else choice(other_values)

    def random_timestamp():
        return datetime(2024, 1, 2) + timedelta(days=30 * rng.randrange(5))

    def random_text(max_words):
        words = (
            choice(WORDS) + choice([" ", ", ", "\n", "_"])
            for _ in range(rng.randint(1, max_words))
        )
        return choice(EMPTY_TEXTS) if rng.random() < 0.2 else "".join(words)

    def random_vector():
        return [rng.gauss(0, 0.2) for _ in range(32)]

    def random_vector_text():
        components = ",".join(f"{x:.6f}" for x in random_vector())
        malformed = [
            None,
            " ",
            "[ ]",
            f"[{components}",
            f"[{components},1]",
            f"[nan,{components}]",
            "[1e999]",
        ]
        edge_cases = [
            f" {components}\n",
            str([0] * 32),
            ", ".join(f"{x * 9:.3e}" for x in random_vector()),
        ]
        return skewed_choice(
            str([0.25] * 32), [f"[{components}]"] * 15 + malformed + edge_cases
        )

    query_texts = [
        None,
        "",
        "and the",
        "?!",
        "zzqx",
        "garden zzqx",
        "garden soil",
        '"SOIL" -gardens',
    ]
    query_texts += [
        "garden",
        "run skies",
        "café 庭園 32GB",
        "help soil run garden",
        "garden soil",
    ]
    annotators = [None, "ann", "Ann", "ann ", *(f"crowd_{n}" for n in range(8))]
    label_values = ["a", "a", "b", "B", "?"]
    cell_values = [*label_values, None, "", "N/A", " N/A ", "\u3000a\t", "\xa0"]
    grades = [None, -1, 0, 1, 3, 7]
    tables = {
        "raw_posts": [
            make_raw_post(
                skewed_choice("p1", [*IDS, None, "NA"]),
                subreddit=skewed_choice(
                    "plants", [None, "Plants", " plants", "tools", "None"]
                ),
                author=choice([None, "[deleted]", "kim", "lee"]),
                created_utc=choice(TIMES),
                title=random_text(4),
                selftext=skewed_choice("garden and the soil", [random_text(30)]),
                score=choice(NUMBERS),
                num_comments=choice(NUMBERS),
                flair=choice([None, "#tip", " "]),
                source_file=skewed_choice("big.csv", ["a.csv", "b (1).xlsx"]),
                ingested_at=random_timestamp(),
            )
            for _ in range(700)
        ],
        "post_vectors": [
            (choice([*IDS, "unknown"]), random_vector_text(), random_timestamp())
            for _ in range(500)
        ],
        "search_queries": list(enumerate(query_texts, start=-20)),
        "search_requests": [
            (
                n,
                skewed_choice("garden", query_texts),
                choice([None, -1, 0, 1, 3, 250, 2**31 - 1]),
                choice([None, None, 0.0, 0.3, 1.0, 60.0, -0.5, float("nan")]),
                random_timestamp(),
            )
            for n in range(-70, -10)
        ],
        "label_sheet": [
            (
                skewed_choice("p1", [*IDS, None, "NA", " "]),
                choice(annotators),
                *rng.choices(cell_values, k=7),
            )
            for _ in range(80)
        ],
        "label_history": [
            make_label_event(
                skewed_choice("p1", [*IDS, "unknown", " P2 "]),
                skewed_choice("ann", annotators),
                choice(label_values),
                random_timestamp(),
                item_type=choice(["post"] * 5 + ["comment"]),
                task_name=choice(["topic", "topic", "Stance", "tone (v2.1)"]),
                guideline_ver=choice(["v1", "v2", None]),
            )
            for _ in range(900)
        ],
        "relevance_grades": [
            (
                rng.randrange(-20, -9),
                choice(IDS),
                choice(annotators),
                choice(grades),
                random_timestamp(),
            )
            for _ in range(600)
        ],
    }
    for name in tables.keys() - {"search_queries"}:
        tables[name] += tables[name][:10]

    post_files = {
        "a b [1].CSV": b'\xef\xbb\xbfid,Text,score\r\n007,"soil\r\n""x""",12.5\r\n\r\nNA\r\n007',
        "fallback.csv": b"Title,Post Id,ID,text,run_id\ngarden,a,b,c,d\n",
        "two_ids.csv": b"id,Post ID\n1,2\n",
        "no_id.csv": b"Title\nx\n",
        "header_only.csv": b"id\n",
        "empty.csv": b"",
        "cut.csv": b'id,title\n1,"abc',
        "long.csv": b"id\n1,2\n",
        "latin.csv": b"id\n\xe9\n",
        "book.xls": workbook(
            [["Post ID", "Score", "Flair"], ["007", 3.0, True], [], [None, 1.5]]
        ),
        "legacy.xls": b"\xd0\xcf\x11\xe0",
        "posts.json": b"{}",
    }
    label_files = {
        "shared.csv": b"post_id,annotator,Title,notes\np1,, a ,n\np1,,a,n\nNA,x,b,\np2,kim, ,\n",
        "own.xlsx": workbook(
            [["ok", "post_id", "coder"], [True, "p1", "kim"], [" N/A ", 7]]
        ),
        "no_id.csv": b"Post ID,topic\np1,a\n",
        "no_tasks.csv": b"post_id,notes\np1,a\n",
        "no_events.csv": b"post_id,topic\n",
        "cut.csv": b'post_id,topic\np1,"a',
        "labels.json": b"{}",
    }
    for name, files in (("post_files", post_files), ("label_files", label_files)):
        tables[name] = [
            (path, random_timestamp(), content) for path, content in files.items()
        ]
    return tables
