"""Filter URLs using static rules and a tree of path templates learnt per host.

Segments that match a variable pattern, such as numbers and hashes, are replaced with wildcards
first. Branches are then merged top-down. Among the children of a node:

- rare segments are treated as variable and merged into ``*``;
- frequent segments whose bad-page rate is close to the sibling median are merged into ``~``;
- all other segments keep their names.

The subtrees of merged branches are combined at the next level. A template is rejected if its
purity, the smoothed bad-page rate among its labelled pages, reaches the configured threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_expressions, sum_columns
from tallyhouse.llm.frames import row_as_struct
from tallyhouse.llm.web import extract_host, extract_path
from tallyhouse.operators.joins import salted_join, union_all
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace

# Patterns for variable path segments, keyed by wildcard. File extensions are ignored.
WILDCARD_PATTERNS = {
    "<date>": r"\d{4}-\d\d(-\d\d)?",
    "<number>": r"\d+",
    "<id>": r"(?=.*\d)[0-9a-fA-F-]{8,}",
}
RARE, SIMILAR = "*", "~"

NODE_KEY = ("host", "template")
LEVEL_KEY = ("node", "level")
BRANCH_KEY = (*LEVEL_KEY, "segment")
COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for generalising paths and rejecting templates."""

    # Branches with fewer URLs than this are treated as rare.
    min_support: int = 5
    # A branch stays separate if its bad-page rate deviates from the sibling median by at least
    # this absolute difference and this many standard errors.
    min_difference: float = 0.1
    min_z_score: float = 2.5
    # Weight of the prior, in labels. A template's prior is the rest of its host, and a host's
    # prior is the corpus.
    smoothing: float = 5.0
    reject_from_purity: float = 0.6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each row's ``url``, using non-null ``is_bad`` values as training labels.

    Adds or overwrites six columns: ``host``, ``path``, the longest matching ``rule`` (null if
    none), the ``verdict`` of that rule (falling back to the tree's), the ``template`` and its
    ``purity``. Block rules take precedence over allow rules of the same length.

    URLs that are null or lack ``://`` get an empty host and path and are classified as one group.
    URLs are never truncated. Duplicate rows are each counted and classified. Without labels the
    tree rejects nothing, and empty input produces empty output.
    """
    parsed = pages.select(
        row_as_struct(pages, *RESULT_COLUMNS).alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    ).withColumn("shape", _generalise_path(F.col("path")))
    with temp_workspace(pages.sparkSession) as work_dir:
        urls = materialise(parsed, work_dir)
        shapes = urls.groupBy("host", "shape").agg(
            row_count("n_urls"),
            F.count("row.is_bad").alias("n_labelled"),
            F.count_if("row.is_bad").alias("n_bad"),
        )
        templated_shapes = _assign_templates(shapes, tree, work_dir)
        templates = materialise(_with_purity(templated_shapes, tree), work_dir)
        scored = salted_join(urls, templates, ["host", "shape"], spread_by="path")
        tree_verdict = F.when(
            F.col("purity") >= tree.reject_from_purity, "block"
        ).otherwise("allow")
        rule = _match_longest_rule(rules)
        verdict_cols = {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], tree_verdict),
        }
        return checkpoint_result(
            scored.withColumns(verdict_cols).select("row.*", *RESULT_COLUMNS)
        )


def _generalise_path(path: Column) -> Column:
    """Split a path into segments and replace variable segments with wildcards."""

    def generalise_segment(segment: Column) -> Column:
        patterns = WILDCARD_PATTERNS.items()
        wildcards = (
            F.when(segment.rlike(rf"^{pattern}(\.\w+)?\z"), name)
            for name, pattern in patterns
        )
        return F.coalesce(*wildcards, segment)

    return F.transform(F.array_remove(F.split(path, "/"), ""), generalise_segment)


def _assign_templates(
    shapes: DataFrame, tree: TemplateTreeConfig, work_dir: str
) -> DataFrame:
    """Assign each shape a ``template``, advancing one fork per pass until no segments remain."""
    initial_cols = {
        "id": F.monotonically_increasing_id(),
        "template": F.lit(""),
        "rest": F.col("shape"),
    }
    passes = [materialise(shapes.withColumns(initial_cols), work_dir)]
    while not (pending := passes[-1].filter("size(rest) > 0")).isEmpty():
        updated = pending.join(
            _resolve_segments_to_fork(pending, tree, work_dir), "id"
        ).withColumns(
            {
                "template": F.concat_ws("/", "template", "names"),
                "rest": F.slice("rest", F.size("names") + 1, F.size("rest")),
            }
        )
        passes.append(materialise(updated.drop("names"), work_dir))
    completed = union_all(passes).filter("size(rest) = 0")
    return completed.drop("id", "rest").replace("", "/", "template")


def _resolve_segments_to_fork(
    shapes: DataFrame, tree: TemplateTreeConfig, work_dir: str
) -> DataFrame:
    """Resolve the ``names`` of each shape's remaining segments, up to and including the next fork.

    All levels below a node are resolved at once, assuming its URLs stay on one branch. This is
    valid up to and including the first level where continuing paths get different names. A path
    therefore needs one pass per fork rather than one per segment.
    """
    segments = shapes.select(
        "id",
        *COUNT_COLUMNS,
        # Hash the node key to avoid repeating a long template for every segment.
        F.unhex(F.sha2(F.concat(*NODE_KEY), 256)).alias("node"),
        (F.size("rest") - 1).alias("last_level"),
        F.posexplode("rest").alias("level", "segment"),
    )
    branches = segments.groupBy(*BRANCH_KEY).agg(*sum_columns(*COUNT_COLUMNS))
    frequent = materialise(
        branches.filter(F.col("n_urls") >= tree.min_support), work_dir
    )
    named = salted_join(
        segments, _name_frequent_branches(frequent, tree), BRANCH_KEY, "left"
    ).fillna(RARE, "name")
    named = materialise(named.select("id", *LEVEL_KEY, "last_level", "name"), work_dir)
    forks = (
        named.filter("level < last_level")
        .groupBy(*LEVEL_KEY)
        .agg((F.min("name") != F.max("name")).alias("is_fork"))
        .filter("is_fork")
        .groupBy("node")
        .agg(F.min("level").alias("fork"))
    )
    resolved = salted_join(named, forks, "node", "left").filter(
        "fork IS NULL OR level <= fork"
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("level", "name")))
    return resolved.groupBy("id").agg(sorted_segments["name"].alias("names"))


def _name_frequent_branches(branches: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Name each frequent branch: its segment if it is an outlier or has no siblings, else ``~``."""
    bad_rate = F.try_divide("n_bad", "n_labelled")
    # Rounding limits the number of distinct rates, which bounds the median's memory use.
    sibling_stats = branches.groupBy(*LEVEL_KEY).agg(
        F.median(F.round(bad_rate, 2)).alias("typical"), row_count("n_siblings")
    )
    deviation = F.abs(bad_rate - F.col("typical"))
    midpoint = (bad_rate + F.col("typical")) / 2
    std_error = F.sqrt(F.try_divide(midpoint * (1 - midpoint), "n_labelled"))
    is_outlier = (deviation >= tree.min_difference) & (
        deviation >= tree.min_z_score * std_error
    )
    name = F.when(is_outlier | (F.col("n_siblings") == 1), F.col("segment")).otherwise(
        SIMILAR
    )
    return salted_join(branches, sibling_stats, LEVEL_KEY).select(
        *BRANCH_KEY, name.alias("name")
    )


def _with_purity(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Add ``purity``, each template's bad-page rate smoothed towards the rest of its host.

    The rate for the rest of the host is in turn smoothed towards the corpus rate.
    """

    def smooth_rate(bad_expr: str, labelled_expr: str, prior: Column | float) -> Column:
        return (F.expr(bad_expr) + tree.smoothing * prior) / (
            F.expr(labelled_expr) + tree.smoothing
        )

    corpus_rate = (
        shapes.agg(F.try_divide(F.sum("n_bad"), F.sum("n_labelled"))).first()[0] or 0.0
    )
    host_totals = shapes.groupBy("host").agg(
        *sum_expressions({"all_bad": "n_bad", "all_labelled": "n_labelled"})
    )
    host_prior = smooth_rate(
        "all_bad - n_bad", "all_labelled - n_labelled", corpus_rate
    )
    template_totals = shapes.groupBy(*NODE_KEY).agg(*sum_columns(*COUNT_COLUMNS))
    purity = salted_join(template_totals, host_totals, "host").select(
        *NODE_KEY, smooth_rate("n_bad", "n_labelled", host_prior).alias("purity")
    )
    return salted_join(shapes.drop(*COUNT_COLUMNS), purity, NODE_KEY)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (len(str(rule)), rule.verdict), reverse=True
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)
