import hashlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from postlake.llm import jobs, jobs_sql
from postlake.llm.packing import plan_batches
from postlake.llm.workspace import Workspace
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_substrings import dedupe_substrings_brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_as_dict,
    frame,
    rows,
)


def read_sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.quality_rules, jobs_sql.BASE_STATISTICS),
        (jobs.warc_round_trip, jobs_sql.RECORD_TYPES),
        (jobs.top_k_search, jobs_sql.HIGHEST_INNER_PRODUCTS),
    ],
    ids=["quality", "warc", "search"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        cursor = conn.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert_same_rows(rows(job(spark, data_dir), *columns), expected)


def test_substring_digests_match_brute_force(spark, small_dir):
    expected = []
    for doc_id, spans, kept_bytes in dedupe_substrings_brute_force(
        read_sample_texts(small_dir), 400
    ):
        n_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert_same_rows(rows(jobs.substring_dedup(spark, small_dir)), expected)


def test_substring_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    long_enough = generate_prose(1, 90)[:400]
    too_short = generate_prose(2, 90)[:399]
    unique = generate_prose(3, 90)[:500]
    assert len(too_short.split()) > 50
    texts = [
        f"({long_enough})",
        f"[{long_enough}]",
        f"({too_short})",
        f"[{too_short}]",
        unique,
    ]
    pq.write_table(
        make_arrow_table(enumerate(texts), DOCS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert rows(jobs.substring_dedup(spark, str(tmp_path))) == [
        (0, 402, 400, 1, sha256(b"()")),
        (1, 402, 400, 1, sha256(b"[]")),
        (2, 401, 0, 0, sha256(texts[2].encode())),
        (3, 401, 0, 0, sha256(texts[3].encode())),
        (4, 500, 0, 0, sha256(unique.encode())),
    ]


def test_token_digests_match_tiktoken(spark, data_dir, tmp_path, expected_ids):
    records = read_sample_texts(data_dir) + EDGE_CASE_DOCS
    expected = []
    pq.write_table(
        make_arrow_table(records, DOCS_SCHEMA), tmp_path / "documents.parquet"
    )
    for doc_id, text in records:
        packed = b"".join(
            token_id.to_bytes(4, "little") for token_id in expected_ids(text)
        )
        expected.append(
            (doc_id, len(packed) // 4, sha256(packed), sha256((text or "").encode()))
        )
    assert_same_rows(rows(jobs.bpe_round_trip(spark, str(tmp_path))), expected)


def test_url_rules_are_mined_from_document_labels(spark, tmp_path):
    sites = ["spam", "news", "shop"]
    pages = [
        (n, f"http://{sites[n % 3]}.test/en/{1000 + n}.html?page=2") for n in range(90)
    ]
    labels = [(1000 + n, 1, int(n % 3 == 0)) for n in range(60)] + [(1060, None, None)]
    pq.write_table(
        make_arrow_table(pages, "page_id long, url string"), tmp_path / "pages.parquet"
    )
    labels_table = make_arrow_table(labels, "doc_id long, quality int, toxic int")
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    verdicts = collect_as_dict(
        jobs.url_verdicts(spark, str(tmp_path)), "page_id", "verdict"
    )
    assert verdicts == {n: "allow" if n % 3 else "block" for n in range(90)}


def test_each_pipeline_stage_applies_expected_changes(spark, tmp_path, expected_ids):
    footer = "Subscribe to our weekly letter."
    passage = generate_prose(50, 55)
    texts = {n: generate_prose(n, 150) for n in range(30)}
    texts |= {
        40: generate_prose(40, 150).replace(" ", "### "),
        41: f"{generate_prose(41, 90)}\n{footer}",
        42: f"{generate_prose(42, 90)}\n{footer}",
        43: texts[0],
        44: make_near_duplicate(texts[1], {70}),
        45: f"{generate_prose(45, 96)}({passage})",
        46: f"{generate_prose(46, 96)}[{passage}]",
    }
    docs = frame(spark, [*texts.items(), (2, texts[2]), *EDGE_CASE_DOCS], DOCS_SCHEMA)
    docs = with_conflicting_columns(docs, "source", "removed_runs", "kept_bytes")
    docs = docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    expected_changes = {
        "quality_rules": {40: None},
        "line_dedup": {42: generate_prose(42, 90), 43: None},
        "near_dedup": {44: None},
        "substring_dedup": {
            45: f"{generate_prose(45, 96)}()",
            46: f"{generate_prose(46, 96)}[]",
        },
    }
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name in expected_changes:
            texts = {
                n: text for n, text in (texts | expected_changes[name]).items() if text
            }
            assert (
                collect_as_dict(docs, "doc_id", "text") == texts
                and docs.dtypes == input_dtypes
            )
            assert docs.filter(
                "n_chars <> length(text) OR kept_bytes <> removed_runs"
            ).isEmpty()
    assert rows(docs, "doc_id", "n_tokens") == [
        (n, len(expected_ids(t))) for n, t in texts.items()
    ]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.line_dedup, [None, 9004, 9004, 9005, 9005]),
        (corpus_pipeline.near_dedup, [None, 9001, 9004, 9004, 9005]),
        (corpus_pipeline.substring_dedup, [None, 9004, 9004, 9005, 9005]),
        (
            corpus_pipeline.packing,
            [None, None, 9001, 9002, 9003, 9004, 9004, 9005, 9005],
        ),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(spark, tmp_path, stage, ids):
    docs = with_conflicting_columns(
        frame(spark, EDGE_CASE_DOCS, DOCS_SCHEMA), "doc", "source", "removed_spans"
    )
    assert rows(stage(spark, docs, str(tmp_path)), "doc_id") == [
        (doc_id,) for doc_id in ids
    ]


def test_pipeline_returns_tokens_of_cleaned_texts(spark, tmp_path, expected_ids):
    records = [
        (n, f"{generate_prose(n, 150)}\nSubscribe to our weekly letter.")
        for n in range(10)
    ]
    pq.write_table(
        make_arrow_table(records, DOCS_SCHEMA), tmp_path / "documents.parquet"
    )
    cleaned = {n: generate_prose(n, 150) if n else text for n, text in records}
    packed = collect_as_dict(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids"
    )
    assert packed == {n: expected_ids(text) for n, text in cleaned.items()}


def test_packed_sequences_match_batch_plan_and_preserve_all_tokens(
    spark, tmp_path, tokenizer, expected_ids
):
    records = [(1, generate_prose(1, 4000)), *EDGE_CASE_DOCS]
    expected = []
    pq.write_table(
        make_arrow_table(records, DOCS_SCHEMA), tmp_path / "documents.parquet"
    )
    for doc_id, text in records:
        ids = expected_ids(text)
        expected += [
            (doc_id, i, ids[i : i + 4096]) for i in range(0, len(ids) or 1, 4096)
        ]
    packed = jobs.bucket_packing(spark, str(tmp_path))
    assert_same_rows(rows(packed, "doc_id", "first_token", "token_ids"), expected)
    plan = plan_batches(frame(spark, records, DOCS_SCHEMA), tokenizer)
    assert rows(packed.drop("token_ids")) == rows(plan)


def test_pipeline_returns_no_sequences_when_all_docs_are_filtered_out(spark, tmp_path):
    pq.write_table(
        make_arrow_table(EDGE_CASE_DOCS, DOCS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_row_numbering_tolerates_task_retries_and_workspace_is_cleaned_up(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    ordered = spark.range(0, 3000, 3, numPartitions=4).mapInArrow(
        fail_first_attempt, "id long"
    )
    with Workspace(spark, "test") as workspace:
        numbered, row_count = workspace.save_numbered(ordered, "n")
        assert (rows(numbered), row_count) == ([(3 * n, n) for n in range(1000)], 1000)
        files = numbered.inputFiles()
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)
