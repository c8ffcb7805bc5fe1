"""Match returned units to the sales they came from, and price changes to the prices before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.text import is_blank, tidy_label
from tillfold.session import new_work_path, write_and_reload


def priced_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with tidy product labels and NaN prices as null."""
    price = F.when(~F.isnan("UnitPrice"), F.col("UnitPrice"))
    return lines.dropDuplicates().select(
        "InvoiceNo", tidy_label(F.col("ProductName")).alias("ProductName"), "Quantity", price.alias("UnitPrice"), "received_at"
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """One row per return line and sale line that share units, and one for the units of a return without a sale.

    Within an invoice and product, returned units in order of arrival use up sold units in order of
    arrival. So both kinds of lines are laid end to end, as stretches of numbered units. The ends of
    all stretches cut the numbers into pieces that belong to one return and one sale each. Two
    running totals find them, so no pairs of lines are formed and then thrown away. Returns without
    a product stay unmatched. Only invoices with a return are read closely.
    """
    returned = lines.where("Quantity < 0").select("InvoiceNo").distinct()
    moving = (F.col("Quantity") < 0) | ((F.col("Quantity") > 0) & ~is_blank(F.col("ProductName")))
    moved = priced_lines(lines.where(moving).join(returned, "InvoiceNo", "left_semi"))
    group = Window.partitionBy("InvoiceNo", "ProductName")
    so_far = group.orderBy("received_at", "UnitPrice", "Quantity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_return, line = F.col("Quantity") < 0, F.struct("received_at", "UnitPrice")
    ends = moved.select(
        "InvoiceNo", "ProductName",
        F.when(is_return, F.sum(F.when(is_return, -F.col("Quantity"))).over(so_far))
        .otherwise(F.sum(F.when(~is_return, F.col("Quantity"))).over(so_far)).alias("end"),
        F.when(is_return, line).alias("returned"),
        F.when(~is_return, line).alias("sold"),
    )
    # From the last unit backwards, the line whose stretch holds a piece is the latest one seen.
    backwards = group.orderBy(F.desc("end"))
    seen = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        "InvoiceNo", "ProductName",
        F.last("returned", ignorenulls=True).over(seen).alias("returned"),
        F.last("sold", ignorenulls=True).over(seen).alias("sold"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
    ).where("units > 0 AND returned IS NOT NULL")
    return pieces.select(
        "InvoiceNo", "ProductName",
        F.col("returned.received_at").alias("returned_at"), F.col("returned.UnitPrice").alias("return_price"),
        F.col("sold.received_at").alias("sold_at"), F.col("sold.UnitPrice").alias("sale_price"),
        "units",
    )


def price_changes(lines: DataFrame) -> DataFrame:
    """Lines whose price differs from that of the product's line before, with that price and its time.

    Lines without a product or price are left out; lines that arrive together go by price, then
    invoice. A product may have any number of lines: they are ordered within each day, and only the
    last price of each day is carried to the next day that has one.
    """
    priced = write_and_reload(priced_lines(lines), new_work_path(lines.sparkSession, "prices"))
    priced = priced.where("ProductName IS NOT NULL AND UnitPrice IS NOT NULL").withColumn("day", F.to_date("received_at"))
    order = ("received_at", "UnitPrice", "InvoiceNo")
    own_day = Window.partitionBy("ProductName", "day").orderBy(*order)
    line = F.struct("received_at", "UnitPrice")
    placed = priced.withColumn("before", F.lag(line).over(own_day))
    last = priced.groupBy("ProductName", "day").agg(F.max_by(line, F.struct(*order)).alias("last"))
    carried = last.select("ProductName", "day", F.lag("last").over(Window.partitionBy("ProductName").orderBy("day")).alias("carried"))
    joined = placed.join(carried, ["ProductName", "day"]).withColumn("before", F.coalesce("before", "carried"))
    return joined.where(F.col("before.UnitPrice") != F.col("UnitPrice")).select(
        "InvoiceNo", "ProductName", "received_at", "UnitPrice",
        F.col("before.UnitPrice").alias("previous_price"), F.col("before.received_at").alias("previous_at"),
    )
