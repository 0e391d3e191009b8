"""How rows of the business database changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators.carried import with_last
from tidewater.operators.changes import dimension_changes, valid_changes
from tidewater.operators.orders import d_int, d_text
from tidewater.operators.sequence import with_neighbours
from tidewater.sources.stored import stored

#: Changes read in a row when looking back through one dimension row's history.
BLOCK = 100_000


def dimension_history(db_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Every version of every dimension row, with the time it was valid.

    A change opens a version when it is the row's first, or brings a column that
    the row lacks or another value for one it has.  Columns: ``sink_table, pk,
    seq`` (of that change), ``valid_from, valid_to`` (arrival of it and of the
    next version's; null for the current one) and ``data``, all columns that the
    row then has, as JSON of texts and nulls.
    """
    changes = stored(dimension_changes(db_changes, rules), "dimension-changes")
    # As many names as the dimension tables have columns.
    names = sorted(r[0] for r in changes.select(F.explode(F.map_keys("cells"))).distinct().collect())
    if not names:
        names = ["id"]
    cell = {f"c{i}": F.when(F.map_contains_key("cells", F.lit(name)), F.struct(F.try_element_at("cells", F.lit(name)).alias("value")))
            for i, name in enumerate(names)}
    keys = ["sink_table", "pk"]
    wide = changes.select(*keys, "seq", "arrival_ts", *[c.alias(n) for n, c in cell.items()])
    block = F.floor(F.col("seq") / F.lit(BLOCK))
    known = with_last(wide, keys, ["seq"], block, list(cell))
    changed = [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"last_{c}")) for c in cell]
    entries = F.filter(F.array(*[F.struct(F.lit(name).alias("key"), F.coalesce(c, f"last_{c}").alias("cell")) for c, name in zip(cell, names)]),
                       lambda e: e["cell"].isNotNull())
    data = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e["cell"]["value"])))
    first = F.lit(True)
    for c in cell:
        first = first & F.col(f"last_{c}").isNull()
    opens = first
    for c in changed:
        opens = opens | c
    versions = known.filter(opens).select(*keys, "seq", F.col("arrival_ts").alias("valid_from"), F.to_json(data, {"ignoreNullFields": "false"}).alias("data"))
    following = with_neighbours(versions, keys, ["seq"], ["valid_from"], prev=False)
    return following.select(*keys, "seq", "valid_from", F.col("next_valid_from").alias("valid_to"), "data")


def order_status_flow(db_changes: DataFrame) -> DataFrame:
    """How many orders go from each status to which next one, and after how long.

    An order's changes go by commit time, then ``seq``; a record sent twice
    counts once.  Changes in a row with one status form a stay.  Columns: ``dt``
    (on which the stay starts), ``from_status, to_status`` (null while the order
    remains there), ``stays, avg_seconds``.
    """
    updates = valid_changes(db_changes).filter((F.col("source_table") == "order_info") & F.col("operate_type").isin("insert", "update"))
    typed = updates.select(
        d_int("id").alias("id"), d_text("order_status").alias("status"), J.integer(J.field(J.parse(F.col("value")), "$.ts")).alias("ts"),
        "seq", F.sha2("value", 256).alias("line"))
    changes = typed.filter("id IS NOT NULL AND status IS NOT NULL AND ts IS NOT NULL").groupBy("line", "id", "status", "ts").agg(F.min("seq").alias("seq"))
    order = ["ts", "seq"]
    stays = with_neighbours(changes.drop("line"), ["id"], order, ["status"], nxt=False).filter("NOT has_prev OR prev_status <> status")
    flow = with_neighbours(stays.select("id", "ts", "seq", "status"), ["id"], order, ["ts", "status"], prev=False)
    return flow.groupBy(
        J.utc_date(F.col("ts") * 1000).alias("dt"), F.col("status").alias("from_status"), F.col("next_status").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("stays"), F.avg(F.col("next_ts") - F.col("ts")).alias("avg_seconds"))
