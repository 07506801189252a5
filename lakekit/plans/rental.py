"""Car rental: one wide table → seven normalized tables → a star.

The normalized model (addresses, customers, fuels, cars, sellers, rental
details and rental links) declares primary and foreign keys. Parquet tables
cannot enforce them, so the normalize job checks them before writing and
refuses to write when any key is duplicated, null or dangling.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import calendar_parts, normalize_time, parse_compact_date
from lakekit.operators.model import audit_keys, latest_per_key, lookup_join
from lakekit.session import job_dir
from lakekit.sources import sinks
from lakekit.sources.tables import read_table

TABLES = ["addresses", "customers", "fuels", "cars", "sellers", "info", "links"]

# Declared primary key of each normalized table.
PRIMARY_KEYS = {
    "addresses": "city",
    "customers": "customer_id",
    "fuels": "fuel_id",
    "cars": "car_id",
    "sellers": "seller_id",
    "info": "rental_id",
}

# Declared foreign keys: (child, column, parent, parent column).
FOREIGN_KEYS = [
    ("customers", "city", "addresses", "city"),
    ("cars", "fuel_id", "fuels", "fuel_id"),
    ("links", "rental_id", "info", "rental_id"),
    ("links", "customer_id", "customers", "customer_id"),
    ("links", "car_id", "cars", "car_id"),
    ("links", "seller_id", "sellers", "seller_id"),
]


class KeyViolationError(RuntimeError):
    """Ends a scheduled run whose key checks failed, after its report was written."""


def addresses(wide: DataFrame) -> DataFrame:
    return wide.select(
        F.col("cidadeCliente").alias("city"), F.col("estadoCliente").alias("state"), F.col("paisCliente").alias("country")
    ).distinct()


def customers(wide: DataFrame) -> DataFrame:
    return wide.select(
        F.col("idCliente").alias("customer_id"), F.col("nomeCliente").alias("name"), F.col("cidadeCliente").alias("city")
    ).distinct()


def fuels(wide: DataFrame) -> DataFrame:
    return wide.select(F.col("idcombustivel").alias("fuel_id"), F.col("tipoCombustivel").alias("fuel_type")).distinct()


def cars(wide: DataFrame) -> DataFrame:
    """Each car's latest state: the rental with the highest mileage (null
    mileage last), then the smallest rental id."""
    rows = wide.select(
        F.col("idCarro").alias("car_id"),
        F.col("modeloCarro").alias("model"),
        F.col("classiCarro").alias("chassis"),
        F.col("marcaCarro").alias("brand"),
        F.col("kmCarro").alias("km"),
        F.col("anoCarro").alias("year"),
        F.col("idcombustivel").alias("fuel_id"),
        F.col("idLocacao").alias("_rental"),
    )
    order = [F.col("km").isNull(), -F.col("km"), F.col("_rental")]
    return latest_per_key(rows, "car_id", order).drop("_rental")


def sellers(wide: DataFrame) -> DataFrame:
    return wide.select(
        F.col("idVendedor").alias("seller_id"),
        F.col("nomeVendedor").alias("name"),
        F.col("sexoVendedor").alias("sex"),
        F.col("estadoVendedor").alias("state"),
    ).distinct()


def info(wide: DataFrame) -> DataFrame:
    return wide.select(
        F.col("idLocacao").alias("rental_id"),
        parse_compact_date("dataLocacao").alias("pickup_date"),
        normalize_time("horaLocacao").alias("pickup_time"),
        parse_compact_date("dataEntrega").alias("return_date"),
        normalize_time("horaEntrega").alias("return_time"),
        F.col("kmCarro").alias("km"),
        F.col("qtdDiaria").alias("days"),
        F.col("vlrDiaria").alias("daily_rate"),
    ).distinct()


def links(wide: DataFrame) -> DataFrame:
    return wide.select(
        F.col("idLocacao").alias("rental_id"),
        F.col("idCliente").alias("customer_id"),
        F.col("idCarro").alias("car_id"),
        F.col("idVendedor").alias("seller_id"),
    ).distinct()


BUILDERS = {
    "addresses": addresses,
    "customers": customers,
    "fuels": fuels,
    "cars": cars,
    "sellers": sellers,
    "info": info,
    "links": links,
}


def normalize(wide: DataFrame) -> dict[str, DataFrame]:
    """The seven normalized tables, lazily."""
    return {name: build(wide) for name, build in BUILDERS.items()}


def audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations of the declared keys: table_name, key_column, key_value, problem, n."""
    references: dict[str, tuple[DataFrame, dict[str, str]]] = {}
    for child, column, parent, _ in FOREIGN_KEYS:
        references.setdefault(child, (tables[child], {}))[1][column] = parent
    return audit_keys({t: (tables[t], key) for t, key in PRIMARY_KEYS.items()}, references)


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate or null primary keys: table_name, key_value, n."""
    return audit(tables).where("problem != 'orphan'").select("table_name", "key_value", "n")


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values without a parent: child_table, child_column, key_value, n."""
    found = audit(tables).where("problem = 'orphan'")
    return found.select(F.col("table_name").alias("child_table"), F.col("key_column").alias("child_column"), "key_value", "n")


def normalize_job(spark: SparkSession, wide: DataFrame, out_dir: str) -> DataFrame:
    """Split the wide table, check the keys, and only then write all seven tables under ``tables``.

    Every violation is reported under ``violations``, an empty table if there
    is none. If there is one, earlier tables stay as they were. Returns one
    row per table with its ``row_count`` and whether it was ``written``.
    """
    # Each table is built once; what is checked is what gets written.
    built = f"{out_dir}/built/{uuid.uuid4().hex}"
    sinks.write_all({n: lambda n=n, df=df: sinks.write_parquet(df, f"{built}/{n}") for n, df in normalize(wide).items()})
    tables = {n: spark.read.parquet(f"{built}/{n}") for n in TABLES}
    sinks.write_parquet(audit(tables), f"{out_dir}/violations")
    written = spark.read.parquet(f"{out_dir}/violations").isEmpty()
    if written:
        sinks.write_all({n: lambda n=n, df=df: sinks.write_parquet(df, f"{out_dir}/tables/{n}") for n, df in tables.items()})
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    return sinks.frozen_report(reduce(DataFrame.unionByName, counts).withColumn("written", F.lit(written)))


def scheduled_normalize(spark: SparkSession, wide: DataFrame, out_dir: str) -> DataFrame:
    """The job as a scheduler runs it: with violations it ends as failed, after its report."""
    report = normalize_job(spark, wide, out_dir)
    if not report.first()["written"]:
        n = spark.read.parquet(f"{out_dir}/violations").count()
        raise KeyViolationError(f"{n} key violations; no table was written. All are listed in {out_dir}/violations")
    return report


# Declared columns of the normalized tables in the catalog.
TABLE_COLUMNS = {
    "addresses": "city string, state string, country string",
    "customers": "customer_id bigint, name string, city string",
    "fuels": "fuel_id int, fuel_type string",
    "cars": "car_id bigint, model string, chassis string, brand string, km bigint, year int, fuel_id int",
    "sellers": "seller_id bigint, name string, sex smallint, state string",
    "info": "rental_id bigint, pickup_date date, pickup_time string, return_date date, return_time string, km bigint, days int, daily_rate double",
    "links": "rental_id bigint, customer_id bigint, car_id bigint, seller_id bigint",
}

# The star over the normalized tables, as views of the same schema.
STAR_VIEWS = {
    "dim_sellers": "SELECT seller_id AS code, name, state, sex FROM {db}.sellers",
    "dim_cars": "SELECT c.car_id AS code, c.model, c.brand, c.year, c.km, f.fuel_type AS fuel, c.chassis "
    "FROM {db}.cars c LEFT JOIN {db}.fuels f ON f.fuel_id = c.fuel_id",
    "dim_customers": "SELECT c.customer_id AS code, c.name, c.city, a.state, a.country "
    "FROM {db}.customers c LEFT JOIN {db}.addresses a ON a.city = c.city",
    "dim_time": "SELECT date, date_format(date, 'yyyy') AS year, date_format(date, 'MM') AS month, date_format(date, 'dd') AS day "
    "FROM (SELECT DISTINCT pickup_date AS date FROM {db}.info WHERE pickup_date IS NOT NULL)",
    "fact_rentals": "SELECT l.rental_id, l.customer_id, l.car_id, l.seller_id, i.pickup_date, i.pickup_time, i.return_date, "
    "i.return_time, i.days, i.daily_rate FROM {db}.links l LEFT JOIN {db}.info i ON i.rental_id = l.rental_id",
}

# A car whose fuel is listed twice stands twice in its dimension, so its brand is looked up by distinct code.
STAR_REPORT = """
SELECT t.year, t.month, c.brand, count(*) AS rentals, coalesce(sum(f.days), 0) AS rental_days,
       coalesce(sum(f.days * f.daily_rate), 0D) AS revenue
FROM {db}.fact_rentals f
LEFT JOIN {db}.dim_time t ON t.date = f.pickup_date
LEFT JOIN (SELECT DISTINCT code, brand FROM {db}.dim_cars) c ON c.code = f.car_id
GROUP BY t.year, t.month, c.brand"""


def star_job(spark: SparkSession, wide: DataFrame, out_dir: str, schema: str) -> DataFrame:
    """Load the normalized tables into the catalog's ``schema``, define the star's views over them, and report from those.

    Tables are created with declared columns and their files under
    ``out_dir``; a rerun replaces their rows. Rows: rentals, days and revenue per
    pick-up month and car brand.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, df in normalize(wide).items():
        sinks.load_table(spark, df, f"{schema}.{name}", TABLE_COLUMNS[name], f"{out_dir}/{name}")
    for name, sql in STAR_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {sql.format(db=schema)}")
    return spark.sql(STAR_REPORT.format(db=schema))


def dim_sellers(t: dict[str, DataFrame]) -> DataFrame:
    return t["sellers"].select(F.col("seller_id").alias("code"), "name", "state", "sex")


def dim_cars(t: dict[str, DataFrame]) -> DataFrame:
    joined = lookup_join(t["cars"], t["fuels"], "fuel_id")
    return joined.select(F.col("car_id").alias("code"), "model", "brand", "year", "km", F.col("fuel_type").alias("fuel"), "chassis")


def dim_customers(t: dict[str, DataFrame]) -> DataFrame:
    joined = lookup_join(t["customers"], t["addresses"].select("city", "state", "country"), "city")
    return joined.select(F.col("customer_id").alias("code"), "name", "city", "state", "country")


def dim_time(t: dict[str, DataFrame]) -> DataFrame:
    days = t["info"].select(F.col("pickup_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return days.select("date", *calendar_parts("date"))


def fact(t: dict[str, DataFrame]) -> DataFrame:
    joined = lookup_join(t["links"], t["info"].drop("km"), "rental_id")
    return joined.select(
        "rental_id", "customer_id", "car_id", "seller_id", "pickup_date", "pickup_time", "return_date", "return_time",
        "days", "daily_rate",
    )


def fleet_use(t: dict[str, DataFrame]) -> DataFrame:
    """Per month and car brand: the fleet, car days out, car days booked more than once, and the share of days out.

    A car is out from its pick-up date to the day before its return, or on
    that one day if both are equal. Rentals without both dates in order don't count.
    """
    rentals = fact(t).where("return_date >= pickup_date and car_id is not null")
    last = F.greatest(F.date_sub("return_date", 1), F.col("pickup_date"))
    days = rentals.select("car_id", "rental_id", F.explode(F.sequence("pickup_date", last)).alias("day"))
    # One row per car and day before any join: two different rentals show in the smallest and largest id.
    out = days.groupBy("car_id", "day").agg((F.min("rental_id") != F.max("rental_id")).alias("double"))
    per_car = out.groupBy("car_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days_out"), F.count_if("double").alias("double_booked")
    )
    used = per_car.join(t["cars"].select("car_id", "brand"), "car_id").groupBy("month", "brand")
    used = used.agg(F.sum("days_out").alias("days_out"), F.sum("double_booked").alias("double_booked"))
    fleet = t["cars"].groupBy(F.col("brand").alias("owned")).agg(F.count(F.lit(1)).alias("fleet"))
    share = F.col("days_out") / (F.col("fleet") * F.dayofmonth(F.last_day("month")))
    joined = used.join(fleet, F.col("brand").eqNullSafe(F.col("owned")))
    return joined.select("month", "brand", "fleet", "days_out", "double_booked", share.alias("utilization"))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return normalize(read_table(spark, root, "rental_wide"))


def rental_addresses(spark, root):
    return _tables(spark, root)["addresses"]


def rental_customers(spark, root):
    return _tables(spark, root)["customers"]


def rental_fuels(spark, root):
    return _tables(spark, root)["fuels"]


def rental_cars(spark, root):
    return _tables(spark, root)["cars"]


def rental_sellers(spark, root):
    return _tables(spark, root)["sellers"]


def rental_info(spark, root):
    return _tables(spark, root)["info"]


def rental_links(spark, root):
    return _tables(spark, root)["links"]


def rental_key_violations(spark, root):
    return check_keys(_tables(spark, root))


def rental_orphans(spark, root):
    return check_references(_tables(spark, root))


def rental_normalize_job(spark, root):
    return normalize_job(spark, read_table(spark, root, "rental_wide"), job_dir(spark, "rental_normalize", root))


def rental_star_job(spark, root):
    """Every source folder has a schema of its own in the catalog."""
    out = job_dir(spark, "rental_star", root)
    return star_job(spark, read_table(spark, root, "rental_wide"), out, f"rental_star_{os.path.basename(out)}")


def rental_dim_sellers(spark, root):
    return dim_sellers(_tables(spark, root))


def rental_dim_cars(spark, root):
    return dim_cars(_tables(spark, root))


def rental_dim_customers(spark, root):
    return dim_customers(_tables(spark, root))


def rental_dim_time(spark, root):
    return dim_time(_tables(spark, root))


def rental_fact(spark, root):
    return fact(_tables(spark, root))


def rental_fleet_use(spark, root):
    return fleet_use(_tables(spark, root))


_T = r"""CASE WHEN regexp_full_match({c}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN lpad(split_part({c}, ':', 1), 2, '0') || ':' || split_part({c}, ':', 2) || ':00' END"""
_D = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"""

_RENTAL_CTES = f"""
addresses AS (SELECT DISTINCT cidadeCliente AS city, estadoCliente AS state, paisCliente AS country FROM rental_wide),
customers AS (SELECT DISTINCT idCliente AS customer_id, nomeCliente AS name, cidadeCliente AS city FROM rental_wide),
fuels AS (SELECT DISTINCT idcombustivel AS fuel_id, tipoCombustivel AS fuel_type FROM rental_wide),
cars AS (
  SELECT car_id, model, chassis, brand, km, year, fuel_id FROM (
    SELECT idCarro AS car_id, modeloCarro AS model, classiCarro AS chassis, marcaCarro AS brand, kmCarro AS km,
           anoCarro AS year, idcombustivel AS fuel_id,
           row_number() OVER (PARTITION BY idCarro ORDER BY kmCarro DESC NULLS LAST, idLocacao) AS rn
    FROM rental_wide WHERE idCarro IS NOT NULL) WHERE rn = 1
),
sellers AS (SELECT DISTINCT idVendedor AS seller_id, nomeVendedor AS name, sexoVendedor AS sex, estadoVendedor AS state
            FROM rental_wide),
info AS (
  SELECT DISTINCT idLocacao AS rental_id, {_D.format(c='dataLocacao')} AS pickup_date,
         {_T.format(c='horaLocacao')} AS pickup_time, {_D.format(c='dataEntrega')} AS return_date,
         {_T.format(c='horaEntrega')} AS return_time, kmCarro AS km, qtdDiaria AS days, vlrDiaria AS daily_rate
  FROM rental_wide
),
links AS (SELECT DISTINCT idLocacao AS rental_id, idCliente AS customer_id, idCarro AS car_id, idVendedor AS seller_id
          FROM rental_wide)"""

RENTAL_ADDRESSES_SQL = f"WITH {_RENTAL_CTES} SELECT * FROM addresses"
RENTAL_CUSTOMERS_SQL = f"WITH {_RENTAL_CTES} SELECT * FROM customers"
RENTAL_FUELS_SQL = f"WITH {_RENTAL_CTES} SELECT * FROM fuels"
RENTAL_CARS_SQL = f"WITH {_RENTAL_CTES} SELECT * FROM cars"
RENTAL_SELLERS_SQL = f"WITH {_RENTAL_CTES} SELECT * FROM sellers"
RENTAL_INFO_SQL = f"WITH {_RENTAL_CTES} SELECT * FROM info"
RENTAL_LINKS_SQL = f"WITH {_RENTAL_CTES} SELECT * FROM links"

RENTAL_KEY_VIOLATIONS_SQL = f"""WITH {_RENTAL_CTES},
k AS (
  SELECT 'addresses' AS table_name, city::VARCHAR AS key_value FROM addresses
  UNION ALL SELECT 'customers', customer_id::VARCHAR FROM customers
  UNION ALL SELECT 'fuels', fuel_id::VARCHAR FROM fuels
  UNION ALL SELECT 'cars', car_id::VARCHAR FROM cars
  UNION ALL SELECT 'sellers', seller_id::VARCHAR FROM sellers
  UNION ALL SELECT 'info', rental_id::VARCHAR FROM info
)
SELECT table_name, key_value, count(*)::BIGINT AS n FROM k GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL"""

RENTAL_ORPHANS_SQL = f"""WITH {_RENTAL_CTES},
refs AS (
  SELECT 'customers' AS child_table, 'city' AS child_column, city::VARCHAR AS key_value FROM customers
    WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM addresses WHERE city IS NOT NULL)
  UNION ALL SELECT 'cars', 'fuel_id', fuel_id::VARCHAR FROM cars
    WHERE fuel_id IS NOT NULL AND fuel_id NOT IN (SELECT fuel_id FROM fuels WHERE fuel_id IS NOT NULL)
  UNION ALL SELECT 'links', 'rental_id', rental_id::VARCHAR FROM links
    WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM info WHERE rental_id IS NOT NULL)
  UNION ALL SELECT 'links', 'customer_id', customer_id::VARCHAR FROM links
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'links', 'car_id', car_id::VARCHAR FROM links
    WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM cars WHERE car_id IS NOT NULL)
  UNION ALL SELECT 'links', 'seller_id', seller_id::VARCHAR FROM links
    WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
)
SELECT child_table, child_column, key_value, count(*)::BIGINT AS n FROM refs GROUP BY ALL"""

RENTAL_DIM_SELLERS_SQL = f"WITH {_RENTAL_CTES} SELECT seller_id AS code, name, state, sex FROM sellers"
RENTAL_DIM_CARS_SQL = f"""WITH {_RENTAL_CTES}
SELECT c.car_id AS code, c.model, c.brand, c.year, c.km, f.fuel_type AS fuel, c.chassis
FROM cars c LEFT JOIN fuels f ON f.fuel_id = c.fuel_id"""
RENTAL_DIM_CUSTOMERS_SQL = f"""WITH {_RENTAL_CTES}
SELECT c.customer_id AS code, c.name, c.city, a.state, a.country FROM customers c LEFT JOIN addresses a ON a.city = c.city"""
RENTAL_DIM_TIME_SQL = f"""WITH {_RENTAL_CTES}
SELECT pickup_date AS date, strftime(pickup_date, '%Y') AS year, strftime(pickup_date, '%m') AS month,
       strftime(pickup_date, '%W') AS week, strftime(pickup_date, '%d') AS day
FROM (SELECT DISTINCT pickup_date FROM info WHERE pickup_date IS NOT NULL)"""
RENTAL_FACT_SQL = f"""WITH {_RENTAL_CTES}
SELECT l.rental_id, l.customer_id, l.car_id, l.seller_id, i.pickup_date, i.pickup_time, i.return_date, i.return_time,
       i.days, i.daily_rate
FROM links l LEFT JOIN info i ON i.rental_id = l.rental_id"""
RENTAL_NORMALIZE_JOB_SQL = f"""WITH {_RENTAL_CTES},
ok AS (
  SELECT (SELECT count(*) FROM ({RENTAL_KEY_VIOLATIONS_SQL})) = 0 AND (SELECT count(*) FROM ({RENTAL_ORPHANS_SQL})) = 0 AS w
)
SELECT 'addresses' AS table_name, count(*)::BIGINT AS row_count, (SELECT w FROM ok) AS written FROM addresses
UNION ALL SELECT 'customers', count(*), (SELECT w FROM ok) FROM customers
UNION ALL SELECT 'fuels', count(*), (SELECT w FROM ok) FROM fuels
UNION ALL SELECT 'cars', count(*), (SELECT w FROM ok) FROM cars
UNION ALL SELECT 'sellers', count(*), (SELECT w FROM ok) FROM sellers
UNION ALL SELECT 'info', count(*), (SELECT w FROM ok) FROM info
UNION ALL SELECT 'links', count(*), (SELECT w FROM ok) FROM links"""
RENTAL_STAR_JOB_SQL = f"""WITH {_RENTAL_CTES},
fact AS (SELECT l.car_id, i.pickup_date, i.days, i.daily_rate FROM links l LEFT JOIN info i ON i.rental_id = l.rental_id)
SELECT strftime(pickup_date, '%Y') AS year, strftime(pickup_date, '%m') AS month, brand, count(*)::BIGINT AS rentals,
       coalesce(sum(days), 0)::BIGINT AS rental_days, coalesce(sum(days * daily_rate), 0)::DOUBLE AS revenue
FROM fact LEFT JOIN cars USING (car_id) GROUP BY ALL"""
RENTAL_FLEET_USE_SQL = f"""WITH {_RENTAL_CTES},
days AS (
  SELECT car_id, l.rental_id, unnest(generate_series(pickup_date, greatest(return_date - 1, pickup_date), INTERVAL 1 DAY))::DATE AS day
  FROM links l JOIN info i ON i.rental_id = l.rental_id WHERE return_date >= pickup_date
),
car_days AS (SELECT car_id, day, count(DISTINCT rental_id) AS rentals FROM days GROUP BY ALL),
fleet AS (SELECT brand, count(*) AS fleet FROM cars GROUP BY brand)
SELECT date_trunc('month', day)::DATE AS month, c.brand, any_value(fleet)::BIGINT AS fleet, count(*)::BIGINT AS days_out,
       count(*) FILTER (rentals > 1)::BIGINT AS double_booked,
       count(*) / (any_value(fleet) * day(last_day(date_trunc('month', day)::DATE)))::DOUBLE AS utilization
FROM car_days JOIN cars c USING (car_id) JOIN fleet f ON f.brand IS NOT DISTINCT FROM c.brand
GROUP BY date_trunc('month', day), c.brand"""
