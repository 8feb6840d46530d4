"""Main text extraction from web pages, using wrappers induced from pages on the same host."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakescope.llm import wrappers
from lakescope.llm.dom import Block, Node, parse
from lakescope.llm.url_rules import host_of
from lakescope.llm.wrappers import LayoutCounts, ShapeRegistry, Wrapper, digest
from lakescope.operators.joins import lookup
from lakescope.session import materialize

# Number of shapes aligned per batch. Bounds the memory used by the tree-matching cache.
SHAPE_BATCH_SIZE = 256

_PARSED_PAGE_SCHEMA = (
    "outline string, identity long, tree binary, "
    "blocks array<struct<part int, text long, weight long, opens_run boolean>>"
)
_PARTS_SCHEMA = "shape long, layout long, part long, slot long, enclosing array<long>"


def extract_main_text(pages: DataFrame, cohort_pages: int = 48) -> DataFrame:
    """Return (page_id, url, text) with the main text of each row of `pages` (page_id, url, html).

    The text consists of the article's whitespace-normalized blocks in page order, separated by blank lines. Each
    page is parsed once. A host's distinct shapes are clustered into layouts, then block statistics are aggregated
    per layout and joined back, so no task loads all pages of a host. `cohort_pages` is the number of pages a task
    processes at a time and does not affect the result.

    If a host has only one page, extraction relies on that page's own structure. Null or empty HTML yields empty
    text. Pages without a usable URL are grouped as one host. Duplicate rows and rows with a null id are preserved.
    Empty input returns an empty result; extra columns are ignored.
    """
    parsed_type = pa.struct(to_arrow_schema(StructType.fromDDL(_PARSED_PAGE_SCHEMA)))

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cohort in _split_into_cohorts(batches, cohort_pages):
            parsed = pa.array(
                [_parse_page(html or "") for html in cohort["html"].to_pylist()],
                parsed_type,
            )
            yield cohort.drop_columns("html").append_column("parsed", parsed)

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cohort in _split_into_cohorts(batches, cohort_pages):
            texts = pa.array(map(_extract_page_text, cohort.to_pylist()), pa.string())
            yield cohort.select(["page_id", "url"]).append_column("text", texts)

    parsed_pages = materialize(
        pages.select(
            col("page_id").cast("long"),
            "url",
            "html",
            host_of(col("url")).alias("host"),
        )
        .mapInArrow(
            parse_pages,
            f"page_id long, url string, host string, parsed struct<{_PARSED_PAGE_SCHEMA}>",
        )
        .select(
            "page_id",
            "url",
            "host",
            "parsed.*",
            xxhash64("host", "parsed.outline").alias("shape"),
        )
    )
    shapes = parsed_pages.groupBy("host", "shape", "outline").agg(
        F.min("page_id").alias("first_page")
    )
    parts = materialize(
        shapes.groupBy("host").applyInArrow(_align_parts, _PARTS_SCHEMA)
    )
    pages_with_counts = lookup(
        parsed_pages.select("page_id", "url", "shape", "tree"),
        materialize(_layout_counts(parsed_pages, parts)),
        ["shape"],
    )
    return pages_with_counts.mapInArrow(
        extract_texts, "page_id long, url string, text string"
    )


def _split_into_cohorts(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _parse_page(html: str) -> tuple:
    """Parse a page, strip its boilerplate and return a tuple matching `_PARSED_PAGE_SCHEMA`."""
    page, registry = parse(html), ShapeRegistry()
    wrappers.strip_boilerplate(page)
    part_by_node = dict(registry.parts(page))
    blocks = [
        (part, digest(block.text), len(block.text) - block.linked, index == 0)
        for node, part in part_by_node.items()
        for index, block in enumerate(node.blocks)
    ]
    tree = zstandard.compress(
        json.dumps(_serialize_node(page, part_by_node), ensure_ascii=False).encode(), 1
    )
    return (
        json.dumps(registry.outline(registry.number(page))),
        digest(repr(wrappers.identity(page))),
        tree,
        blocks,
    )


def _serialize_node(node: Node, part_by_node: Mapping[Node, int]) -> list:
    blocks = [(block.text, block.tag, block.linked) for block in node.blocks]
    return [
        part_by_node[node],
        node.tag,
        node.names,
        [_serialize_node(child, part_by_node) for child in node.children],
        blocks,
    ]


def _deserialize_node(serialized: Sequence, part_by_node: dict[Node, int]) -> Node:
    part, tag, names, children, blocks = serialized
    node = Node(
        tag,
        tuple(names),
        [_deserialize_node(child, part_by_node) for child in children],
        [Block(*fields) for fields in blocks],
    )
    part_by_node[node] = part
    return node


def _align_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cluster one host's shapes into layouts and map their parts to slots, yielding `_PARTS_SCHEMA` batches.

    A layout uses the id of its first shape. Each slot's `enclosing` list includes the slot itself.
    """
    shapes = pa.Table.from_batches(batches).sort_by(
        [("first_page", "ascending"), ("outline", "ascending")]
    )
    layout_outlines = {}
    for batch in shapes.to_batches(SHAPE_BATCH_SIZE):
        registry, rows = ShapeRegistry(), []
        outline_ids = {
            layout: registry.number_outline(outline)
            for layout, outline in layout_outlines.items()
        }
        for shape, outline in zip(
            batch["shape"].to_pylist(), map(json.loads, batch["outline"].to_pylist())
        ):
            outline_id = registry.number_outline(outline)
            matches = (
                candidate
                for candidate in outline_ids
                if registry.similarity(outline_id, outline_ids[candidate])
                >= wrappers.SAME_LAYOUT_THRESHOLD
            )
            if (layout := next(matches, shape)) == shape:
                layout_outlines[shape], outline_ids[shape] = outline, outline_id
            for part, slot in enumerate(
                registry.slots(outline_id, outline_ids[layout])
            ):
                path = [
                    digest(repr((layout, slot[:depth])))
                    for depth in range(len(slot) + 1)
                ]
                rows.append(
                    {
                        "shape": shape,
                        "layout": layout,
                        "part": part,
                        "slot": path[-1],
                        "enclosing": path,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows)


def _layout_counts(parsed_pages: DataFrame, parts: DataFrame) -> DataFrame:
    """Return one row per shape with its layout's page counts and, in `slots`, slot statistics ordered by part."""
    layouts = parts.where("part = 0").select("shape", "layout")
    page_counts = materialize(
        lookup(parsed_pages.select("shape", "identity"), layouts, ["shape"])
        .groupBy("layout")
        .agg(
            count("*").alias("pages"),
            count_distinct("identity").alias("different_pages"),
        )
    )
    block_stats = (
        lookup(
            parsed_pages.select("shape", "identity", inline("blocks")),
            parts.drop("enclosing"),
            ["shape", "part"],
        )
        .groupBy("layout", "slot", "text")
        .agg(
            count_distinct("identity").alias("holders"),
            F.sum("weight").alias("weight"),
            count_if("opens_run").alias("fillings"),
        )
    )
    # This threshold is looser than the one used within the main content, so it covers those constant blocks too.
    min_pages = greatest(
        lit(wrappers.CONSTANT_PAGES), wrappers.CONSTANT_SHARE * col("different_pages")
    )
    is_constant = col("holders") >= min_pages
    slot_stats = materialize(
        lookup(block_stats, page_counts, ["layout"])
        .groupBy("slot")
        .agg(
            F.sum("fillings").alias("fillings"),
            F.sum(when(~is_constant, col("weight"))).alias("weight"),
            collect_list(when(is_constant, struct("text", "holders"))).alias(
                "constants"
            ),
        )
    )
    varying_weights = (
        lookup(
            parts.select("slot", "enclosing").distinct(), slot_stats, ["slot"], "inner"
        )
        .select(explode("enclosing").alias("slot"), "weight")
        .groupBy("slot")
        .agg(F.sum("weight").alias("varying"))
    )
    slot_struct = struct("part", "slot", "fillings", "varying", "constants")
    shape_slots = (
        lookup(lookup(parts, slot_stats, ["slot"]), varying_weights, ["slot"])
        .fillna(0, ["fillings", "varying"])
        .groupBy("shape", "layout")
        .agg(
            to_json(
                sort_array(collect_list(slot_struct)), {"ignoreNullFields": "false"}
            ).alias("slots")
        )
    )
    return lookup(shape_slots, page_counts, ["layout"]).drop("layout")


def _extract_page_text(row: Mapping) -> str:
    part_by_node = {}
    slots = json.loads(row["slots"])
    counts = LayoutCounts(row["pages"], row["different_pages"])
    page = _deserialize_node(
        json.loads(zstandard.decompress(row["tree"])), part_by_node
    )
    for stats in slots:
        counts.fillings[stats["slot"]], counts.varying_in_slot[stats["slot"]] = (
            stats["fillings"],
            stats["varying"],
        )
        for block in stats["constants"] or ():
            counts.holders[stats["slot"], block["text"]] = block["holders"]
    return "\n\n".join(
        Wrapper(
            counts, {node: slots[part]["slot"] for node, part in part_by_node.items()}
        ).extract(page)
    )
