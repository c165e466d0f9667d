from tests.comparison import assert_same_rows, connect
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, collect_id_and_text, prose
from visitprint.llm.line_dedup import dedup_lines, drop_shared_lines
from visitprint.llm.queries import SHARED_LINES_SQL, shared_line_report

COPYRIGHT_NOTICE = "All rights are reserved."


def test_report_matches_reference_sql(spark, corpus_folder):
    connection = connect(corpus_folder)
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_folder}/documents.parquet/*.parquet'"
    )
    report = shared_line_report(spark, corpus_folder).collect()
    assert_same_rows(report, connection.sql(SHARED_LINES_SQL).fetchall())
    assert any(row.n_dropped for row in report)


def test_deduplicates_lines_meeting_length_and_frequency_thresholds(spark):
    short_line = "é" * 19
    long_line = "é" * 20
    rare_line = "in just two documents only"
    rows = [
        (
            1,
            f"{COPYRIGHT_NOTICE}\nown\n{short_line}\n{rare_line}\n{rare_line}\n \t{COPYRIGHT_NOTICE.upper()}\r\n",
        ),
        (2, f"{short_line}\n{long_line}\n{rare_line}"),
        (3, f"{COPYRIGHT_NOTICE}\n{long_line}"),
        (4, f"{long_line}\n{short_line}\n{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}"),
        (0, f"{long_line.upper()}\n {COPYRIGHT_NOTICE}"),
        (None, COPYRIGHT_NOTICE),
    ]
    actual = (
        dedup_lines(make_documents_df(spark, rows))
        .select("row.doc_id", "n_lines", "n_dropped", "kept_text")
        .collect()
    )
    expected = [
        (1, 7, 2, f"own\n{short_line}\n{rare_line}\n{rare_line}\n"),
        (2, 3, 1, f"{short_line}\n{rare_line}"),
        (3, 2, 2, ""),
        (4, 4, 0, rows[3][1]),
        (0, 2, 0, rows[4][1]),
        (None, 1, 1, ""),
    ]
    assert_same_rows(actual, expected)


def test_handles_skewed_lines_duplicate_rows_and_long_documents(spark, as_if_large):
    rows = [
        (doc_id, f"{prose(doc_id, 20)}\n{COPYRIGHT_NOTICE}") for doc_id in range(200)
    ]
    rows += [rows[0]] * 100 + [(-1, f"{COPYRIGHT_NOTICE}\nx\n" * 50_000)]
    assert_same_rows(
        collect_id_and_text(drop_shared_lines(make_documents_df(spark, rows))),
        brute_force.reference_line_dedup(rows),
    )


def test_preserves_other_columns_and_updates_n_chars(odd_documents):
    cleaned_df = drop_shared_lines(odd_documents)
    assert cleaned_df.dtypes == odd_documents.dtypes
    rows = cleaned_df.collect()
    assert_same_rows(
        [row[:2] for row in rows],
        brute_force.reference_line_dedup(collect_id_and_text(odd_documents)),
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert {value for row in rows for value in row[5:]} == {"mine"}


def test_empty_input_returns_no_rows(no_documents):
    assert drop_shared_lines(no_documents).collect() == []
