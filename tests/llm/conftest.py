import pytest

from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from visitprint.llm.queries import read_table


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus_folder(spark, small_folder, odd_documents, tmp_path_factory):
    """Write the sample tables to a temporary folder, adding edge-case rows and conflicting columns to `documents`."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    combined_df = with_conflicting_columns(
        read_table(spark, small_folder, "documents")
    ).union(odd_documents)
    combined_df.write.parquet(f"{folder}/documents.parquet")
    read_table(spark, small_folder, "benchmark").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder


@pytest.fixture(scope="session")
def corpus(spark, corpus_folder):
    return read_table(spark, corpus_folder, "documents")
