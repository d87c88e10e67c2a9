"""A persistent n-gram index of names for search suggestions, reusable across query batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, contains, lit, lower

from shotlake.operators import search
from shotlake.operators.ordering import SLICE, SLICE_ROW
from shotlake.operators.search import SUGGESTION_COLUMNS, QueryNgrams
from shotlake.operators.selections import ChartTables
from shotlake.session import choose_join_strategy
from shotlake.sources.store import Store

_POSITION_COLUMNS = [SLICE, SLICE_ROW]


class SearchIndex:
    """Inverted index: ``names`` in display order, n-gram ``postings`` and document frequencies (``holders``).

    Postings map n-grams to name positions and are range-partitioned by n-gram, so a single query reads only
    a few pages, and the postings of a frequent n-gram can span multiple files.
    """

    def __init__(self, store: Store):
        self.spark = store.spark
        self.names = store.table("search_index/names")
        self.postings = store.table(
            "search_index/postings", sort_by=["gram", *_POSITION_COLUMNS]
        )
        self.holders = store.table("search_index/holders", sort_by=["gram"])

    def follow(self, origin: str, load_tables: Callable[[], ChartTables]) -> bool:
        """Index ``load_tables()`` unless ``origin`` is unchanged, and return whether the index was built.

        The three tables share a version, committed by the last write. Until then, readers see the previous version.
        """
        if self.holders.origin() == origin:
            return False
        version = self.names.next_number()
        self.names.write(search.sort_candidates_into_slices(load_tables()), version)
        postings_df = search.build_ngram_index(self.names.read(version)).select(
            "gram", *_POSITION_COLUMNS
        )
        self.postings.write(
            postings_df.repartitionByRange("gram", *_POSITION_COLUMNS), version
        )
        self.holders.write(
            self.postings.read(version).groupBy("gram").count(), version, origin
        )
        return True

    def suggestions(self, query_ngrams: QueryNgrams) -> DataFrame:
        """Return the same result as :func:`~shotlake.operators.search.suggestions`, using the stored index."""
        names_df, postings_df, frequencies_df = self._read()
        # Repartition explicitly: Spark cannot estimate the join fan-out from the size of the postings.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        candidates_df = postings_df.join(
            search.select_rarest_ngrams(query_ngrams, frequencies_df), "gram"
        ).repartition(num_partitions, *_POSITION_COLUMNS)
        named_candidates_df = candidates_df.join(
            names_df.hint(choose_join_strategy(names_df)), _POSITION_COLUMNS
        )
        return search.rank_matches(named_candidates_df.filter(contains("name", "text")))

    def search(self, query: str | None) -> DataFrame:
        """Return suggestions for one query in display order, pushing its n-grams down as scan filters."""
        names_df, postings_df, frequencies_df = self._read()
        query_df = self.spark.range(1, numPartitions=1).select(
            lit(query).cast("string").alias("search_text")
        )
        ngrams = [
            row.gram
            for row in search.extract_query_ngrams(query_df).select("gram").collect()
        ]
        ngram_counts = dict(frequencies_df.filter(col("gram").isin(ngrams)).collect())
        positions_df = postings_df.filter(
            col("gram")
            == lit(
                min(ngrams, key=lambda ngram: ngram_counts.get(ngram, 0), default=None)
            )
        )
        return (
            search.match_names(
                names_df.join(positions_df, _POSITION_COLUMNS, "left_semi"), query
            )
            .orderBy(*_POSITION_COLUMNS)
            .select(*SUGGESTION_COLUMNS)
        )

    def _read(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        frequencies_df = self.holders.read()
        version = self.holders.last_number()
        return (
            self.names.read(version).withColumn("name", lower("full_name")),
            self.postings.read(version),
            frequencies_df,
        )
