"""Triple patterns as joins: each pattern is a filter on the triples, and shared variables are the join keys.

Cyclic patterns can produce very large intermediate results. Joining two sides of a triangle pairs every incoming edge
of a high-degree node with every outgoing edge, before the third side can filter them. So when a partial solution can
be extended along a cycle by either of two joins, the one with fewer matches is used. This follows worst-case optimal
joins (Ngo, Ré and Rudra, 2013), and finds the triangles among m edges with O(m^1.5) intermediate rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, when

from tallyhouse.storage import new_scratch_path

TRIPLE_COLUMNS = ["subj", "pred", "obj"]

# A tuple of three terms, or a whitespace-separated string in which only the object may contain whitespace.
TriplePattern = str | tuple[str, str, str]

# A sequence of patterns, or a single string of patterns separated by ' . '.
PatternGroup = str | Sequence[TriplePattern]


def _match_pattern(
    triples: DataFrame, pattern: TriplePattern, variable_columns: dict[str, str]
) -> DataFrame:
    """Return a pattern's distinct bindings. Adds a Spark-safe column name to ``variable_columns`` per new variable."""
    terms = pattern.split(maxsplit=2) if isinstance(pattern, str) else pattern
    if len(terms) != 3:
        raise ValueError(f"{pattern!r} needs a subject, a predicate and an object")
    positions = {}
    for position, term in zip(TRIPLE_COLUMNS, terms):
        if not term.startswith("?"):
            triples = triples.where(col(position) == term)
        elif (
            column := variable_columns.setdefault(term[1:], f"v{len(variable_columns)}")
        ) in positions:
            triples = triples.where(col(position) == col(positions[column]))
        else:
            positions[column] = position
    return triples.select(*positions.values()).toDF(*positions).distinct()


def _get_common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [name for name in left.columns if name in right.columns]


def _exclude_table(tables: Sequence[DataFrame], excluded: DataFrame) -> list[DataFrame]:
    return [table for table in tables if table is not excluded]


def find_cyclic_tables(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Return the tables left by GYO reduction, which repeatedly removes any whose join keys are all in one other table."""
    for table in tables:
        other_tables = _exclude_table(tables, table)
        join_keys = {
            name for other in other_tables for name in _get_common_columns(table, other)
        }
        if not join_keys or any(
            join_keys.issubset(other.columns) for other in other_tables
        ):
            return find_cyclic_tables(other_tables)
    return list(tables)


def _add_degrees(solutions: DataFrame, candidates: Sequence[DataFrame]) -> DataFrame:
    """Materialize the solutions that match every candidate table, with the match counts in ``degree_<index>``."""
    spark = solutions.sparkSession
    with_degrees = solutions
    for index, table in enumerate(candidates):
        join_keys = _get_common_columns(solutions, table)
        # The degrees are already partitioned by join key. Rebalance, as Spark only splits skewed keys after a shuffle.
        with_degrees = with_degrees.join(
            table.groupBy(join_keys)
            .agg(count("*").alias(f"degree_{index}"))
            .hint("rebalance"),
            join_keys,
        )
    scratch_path = new_scratch_path(spark)
    with_degrees.write.parquet(scratch_path)
    return spark.read.schema(with_degrees.schema).parquet(scratch_path)


def _join_pending_tables(
    solutions: DataFrame, pending: Sequence[DataFrame]
) -> DataFrame:
    """Join the pending tables to the solutions: filtering semi-joins first, then cyclic joins, then the rest."""
    if not pending:
        return solutions
    joinable = [table for table in pending if _get_common_columns(solutions, table)]
    joinable.sort(
        key=lambda table: len(table.columns)
        - len(_get_common_columns(solutions, table))
    )
    if not joinable:
        # With no shared variables the query needs a cross join. Spark broadcasts a side only if it is known to be small.
        return solutions.join(natural_join_all(pending), lit(True))

    next_table = joinable[0]
    if set(next_table.columns) <= set(solutions.columns):
        return _join_pending_tables(
            solutions.join(next_table, next_table.columns, "left_semi"),
            _exclude_table(pending, next_table),
        )

    def join_via(table: DataFrame, subset: DataFrame) -> DataFrame:
        return _join_pending_tables(
            subset.select(solutions.columns).join(
                table, _get_common_columns(solutions, table)
            ),
            _exclude_table(pending, table),
        )

    cyclic_tables = find_cyclic_tables([solutions, *pending])
    candidates = [
        table for table in joinable if any(table is member for member in cyclic_tables)
    ][:2]
    if len(candidates) < 2:
        return join_via(next_table, solutions)
    with_degrees = _add_degrees(solutions, candidates)
    first_is_cheaper = col("degree_0") <= col("degree_1")
    return join_via(candidates[0], with_degrees.where(first_is_cheaper)).unionByName(
        join_via(candidates[1], with_degrees.where(~first_is_cheaper))
    )


def natural_join_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Return the natural join of deduplicated tables, starting from a table in a cycle if there is one."""
    if not tables:
        raise ValueError(
            "a question, and each of its groups, needs at least one pattern"
        )
    first_table = (find_cyclic_tables(tables) or tables)[0]
    return _join_pending_tables(first_table, _exclude_table(tables, first_table))


def join_optional(
    solutions: DataFrame, optional_matches: DataFrame, always_bound: Sequence[str]
) -> DataFrame:
    """Left join each solution to all compatible optional matches, keeping unmatched solutions.

    A variable left unbound (null) by an earlier group matches any value and is bound to it. The solutions are therefore
    split by which shared variables are bound, and each subset uses only those as its join keys.
    """
    spark = solutions.sparkSession
    shared_columns = _get_common_columns(solutions, optional_matches)
    nullable_columns = [name for name in shared_columns if name not in always_bound]
    unbound_names = concat_ws(
        " ", *(when(col(name).isNull(), name) for name in nullable_columns)
    )
    null_patterns = []
    if nullable_columns:
        scratch_path = new_scratch_path(spark)
        solutions.write.parquet(scratch_path)
        solutions = spark.read.schema(solutions.schema).parquet(scratch_path)
        # Safe to collect: the number of null patterns is bounded by the query's variables, not by the data size.
        null_patterns = [
            null_pattern
            for (null_pattern,) in solutions.select(unbound_names).distinct().collect()
        ]

    joined_subsets = []
    for null_pattern in null_patterns or [""]:
        subset = solutions.where(unbound_names == null_pattern).drop(
            *null_pattern.split()
        )
        if join_keys := _get_common_columns(subset, optional_matches):
            joined_subsets.append(subset.join(optional_matches, join_keys, "left"))
        elif optional_matches.isEmpty():
            joined_subsets.append(
                subset.withColumns(
                    dict.fromkeys(optional_matches.columns, lit(None).cast("string"))
                )
            )
        else:
            # An outer join without a key would make Spark broadcast the optional matches regardless of their size.
            joined_subsets.append(subset.join(optional_matches, lit(True)))
    return reduce(DataFrame.unionByName, joined_subsets)


def match_graph_pattern(
    triples: DataFrame, where: PatternGroup, optional: Sequence[PatternGroup] = ()
) -> DataFrame:
    """Return the distinct solutions of the patterns, with one column per variable in order of first appearance."""
    variable_columns = {}

    def match_group(group: PatternGroup) -> DataFrame:
        patterns = group.split(" . ") if isinstance(group, str) else group
        return natural_join_all(
            [_match_pattern(triples, pattern, variable_columns) for pattern in patterns]
        )

    solutions = match_group(where)
    always_bound = solutions.columns
    for group in optional:
        solutions = join_optional(solutions, match_group(group), always_bound)
    return (
        solutions.select(*variable_columns.values()).distinct().toDF(*variable_columns)
    )
