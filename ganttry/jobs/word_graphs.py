"""Jobs that build word co-occurrence graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_intersect, explode, lit

from ganttry.common.scaling import spread
from ganttry.common.workspace import checkpoint
from ganttry.functions.core import column
from ganttry.operators import word_graph, words
from ganttry.operators.cleaning import ALL_AREAS, filter_area
from ganttry.operators.graph_layout import PIVOTS, compute_layout
from ganttry.operators.word_graph import MIN_DEGREE, Graph
from ganttry.operators.words import DEFAULT_RULES, StopWords, WordRules
from ganttry.sources import sheets
from ganttry.sources.files import FileSource, get_file_order_column, read_files
from ganttry.sources.releases import Release, publish_release


def build_word_graph(
    df: DataFrame,
    id_col: str,
    text_col: str,
    output: str,
    stop_words: StopWords = None,
    area: str = ALL_AREAS,
    area_col: str = "regions",
    rules: WordRules = DEFAULT_RULES,
    min_degree: int = MIN_DEGREE,
    weight: str = "last",
) -> Release:
    """Write the pruned word graph of one area as `nodes` and `edges`, with drawing attributes.

    `weight` selects how edges are weighted: 'last' uses the count of the direction that occurs last
    when ordered by `id_col`, and 'sum' adds the counts of both directions.
    """
    filtered_df = filter_area(df, area, area_col)
    texts_df = filtered_df.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    )
    pairs_df = words.text_pairs(
        spread(texts_df, "id"), "text", ["id"], stop_words, rules
    )
    graph = _build_pruned_graph(pairs_df, ["id"], [], min_degree, weight)
    return publish_release(df.sparkSession, output, graph._asdict())


def compute_word_graph_layout(
    graph_release: Release, output: str, num_pivots: int = PIVOTS
) -> Release:
    """Write the graph from `build_word_graph` with `x` and `y` coordinates added to its `nodes`."""
    graph = Graph(graph_release.table("nodes"), graph_release.table("edges"))
    return publish_release(
        graph_release.spark,
        output,
        {"nodes": compute_layout(graph, num_pivots), "edges": graph.edges},
    )


def build_sheet_word_graphs(
    spark: SparkSession,
    source: FileSource,
    text_col: str,
    output: str,
    stop_words: StopWords = None,
    areas: Sequence[str] = (ALL_AREAS,),
    area_col: str = "regions",
    rules: WordRules = DEFAULT_RULES,
    min_degree: int = MIN_DEGREE,
    weight: str = "last",
) -> Release:
    """Build a word graph for each of `areas` from a directory of UTF-16 sheets.

    The output matches `build_word_graph`, with an extra `area` column in both tables. Records with
    too many fields go to `quarantine`. Sheets read from a plain directory are ordered by path.
    """
    sheets_df = sheets.read_sheets(
        read_files(spark, source, "*.txt"), sheets.UTF16_SHEETS
    )
    blocks_df = checkpoint(sheets.sheet_blocks(sheets_df))
    row_areas = array(lit(ALL_AREAS), sheets.cell_under(area_col))
    order = [get_file_order_column(spark, source), "row_no"]
    texts_df = sheets.sheet_rows(blocks_df).select(
        *order,
        sheets.cell_under(text_col).alias("text"),
        explode(array_intersect(lit(list(areas)), row_areas)).alias("area"),
    )
    pairs_df = words.text_pairs(texts_df, "text", ["area", *order], stop_words, rules)
    graph = _build_pruned_graph(pairs_df, order, ["area"], min_degree, weight)
    outputs = {**graph._asdict(), "quarantine": sheets.overlong_records(blocks_df)}
    return publish_release(spark, output, outputs)


def _build_pruned_graph(
    pairs_df: DataFrame,
    order: Sequence[str],
    group_cols: Sequence[str],
    min_degree: int,
    weight: str,
) -> Graph:
    if weight == "last":
        edges_df = word_graph.last_seen_edges(pairs_df, order, group_cols)
    elif weight == "sum":
        edges_df = word_graph.summed_edges(pairs_df, group_cols)
    else:
        raise ValueError(f"Unknown weight {weight!r}; use 'last' or 'sum'")
    return word_graph.with_drawing_attributes(
        word_graph.prune_graph(edges_df, min_degree, group_cols), group_cols
    )
