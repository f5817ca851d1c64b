"""Reports over the raw arrival records.

Most reports count *records*, the distinct whole rows of the arrival table
(exact copies count once, nulls compare equal), and take those rows as their
input: ``distinct_records`` computes them, ``stored_records`` computes them
once per input and keeps them in the shared folder, so the reports share one
dedup and each reads back only its own columns. That dedup shuffles a hash of
each row and whole rows only where hashes repeat; the grouping after it runs
on the deduplicated rows with map-side partial aggregation, and the per-group
windows (shares, top positions) run on the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import storage
from starmart.functions.dates import period_index, sas_days_to_date
from starmart.functions.numbers import whole_number
from starmart.operators.joins import broadcast_if_small
from starmart.operators.sketches import approx_quantiles, heavy_hitters, uniform_hash
from starmart.sources.labels import list_codes
from starmart.storage import checkpointed


def distinct_records(arrivals: DataFrame) -> DataFrame:
    """Distinct whole arrival rows (nulls compare equal): the input of the record reports."""
    return arrivals.distinct()


def stored_records(arrivals: DataFrame, input_path: str) -> DataFrame:
    """``distinct_records(arrivals)``, computed once per input file and kept in the shared folder.

    The record reports share one dedup (see ``storage.stored_distinct``); each
    report then scans only the columns it needs. ``input_path`` names the files ``arrivals``
    was read from. Equal rows name the same delivered file, so a new month is
    compared with stored rows of its own file alone.
    """
    return storage.stored_distinct(arrivals, input_path, lambda rows: rows, "records", ["source_file"])


def _share(count: str, *over: str) -> Column:
    return (F.col(count) / F.sum(count).over(Window.partitionBy(*over))).cast("double")


def _decode(df: DataFrame, code: Column, lists: DataFrame, list_name: str, alias: str) -> DataFrame:
    """Add the label of ``code`` (written as digits) from one code list."""
    labels = list_codes(lists, list_name).select(F.col("code").alias("_code"), F.col("label").alias(alias))
    # A code list is one section of the code file: broadcast after a size check.
    out = df.join(broadcast_if_small(labels), code.cast("string") == F.col("_code"), "left")
    return out.drop("_code")


def age_distribution_by_visa(records: DataFrame) -> DataFrame:
    """Records per visa code and ten-year age band, with the band's share of the visa code."""
    counts = (
        records
        .select(
            whole_number("i94visa").alias("visa_code"),
            (F.floor(F.col("i94bir") / 10) * 10).try_cast("int").alias("age_band"),
        )
        .groupBy("visa_code", "age_band")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    return counts.withColumn("share", _share("arrivals", "visa_code"))


def airline_share_by_port(records: DataFrame) -> DataFrame:
    """Records per (port, year, airline) and the airline's share of the port-year."""
    counts = (
        records
        .select(F.col("i94port").alias("port"), whole_number("i94yr").alias("year"), "airline")
        .groupBy("port", "year", "airline")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    return counts.withColumn("share", _share("arrivals", "port", "year"))


def approx_age_quantiles_by_port(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact record count and approximate median and 90th percentile age per port."""
    aged = records.where(F.col("i94bir").isNotNull()).select(
        F.col("i94port").alias("port"), whole_number("i94bir").alias("age")
    )
    q = approx_quantiles("age", [0.5, 0.9], accuracy)
    return aged.groupBy("port").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "port", "records",
        F.col("_q")[0].cast("int").alias("median_age"),
        F.col("_q")[1].cast("int").alias("p90_age"),
    )


def approx_distinct_travellers_by_port(arrivals: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct admission numbers per port and year, from HLL sketches.

    Each group keeps a DataSketches HLL sketch (at most ``2**lg_config_k``
    four-bit registers, 32 KiB at the default), merged across tasks; no
    (group, admission number) pairs are shuffled. Small groups stay in the
    sketch's exact list and set modes, large ones have a relative standard
    error of about 1.04 / 2**(lg_config_k / 2), 0.4 % at the default.
    """
    sketch = F.hll_sketch_agg(whole_number("admnum", "bigint"), lg_config_k)
    return (
        arrivals.select(F.col("i94port").alias("port"), whole_number("i94yr").alias("year"), "admnum")
        .groupBy("port", "year")
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimated_travellers"))
    )


def arrivals_by_citizenship_country(records: DataFrame, lists: DataFrame) -> DataFrame:
    """Records per year and country of citizenship, with the country name."""
    counts = (
        records
        .select(whole_number("i94yr").alias("year"), whole_number("i94cit").alias("country_code"))
        .groupBy("year", "country_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    named = _decode(counts, F.col("country_code"), lists, "cntry_l", "country_name")
    return named.select("year", "country_code", "country_name", "arrivals")


def arrivals_by_mode(records: DataFrame, lists: DataFrame) -> DataFrame:
    """Records per year and mode of arrival, with the mode name."""
    counts = (
        records
        .select(whole_number("i94yr").alias("year"), whole_number("i94mode").alias("mode_code"))
        .groupBy("year", "mode_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    named = _decode(counts, F.col("mode_code"), lists, "mode_l", "mode_name")
    return named.select("year", "mode_code", "mode_name", "arrivals")


# Codes of the mode-of-arrival list (i94mode): 1 air, 2 sea, 3 land.
MODE_CODES = {"air": 1, "sea": 2, "land": 3}


def port_arrival_mode_shift(records: DataFrame) -> DataFrame:
    """Per port and year, the shares of air, sea and land records and their change.

    Shares are of all the port-year's records (records with another or no
    mode count in ``arrivals`` only). ``<mode>_share_change`` is the share
    minus the share of the year before, null when the port has no records in
    that year (gaps are not bridged).
    """
    mode = whole_number("i94mode")
    counts = (
        records.where(F.col("i94port").isNotNull())
        .groupBy(F.col("i94port").alias("port"), whole_number("i94yr").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            *[F.count_if(mode == code).alias(f"_{name}") for name, code in MODE_CODES.items()],
        )
    )
    order = Window.partitionBy("port").orderBy("year")
    follows = F.lag("year").over(order) == F.col("year") - 1
    shares = counts.select(
        "port", "year", "arrivals",
        *[(F.col(f"_{name}") / F.col("arrivals")).cast("double").alias(f"{name}_share") for name in MODE_CODES],
    )
    changes = [
        F.when(follows, F.col(f"{name}_share") - F.lag(f"{name}_share").over(order))
        .cast("double")
        .alias(f"{name}_share_change")
        for name in MODE_CODES
    ]
    return shares.select("*", *changes)


def arrivals_by_visa_category_year(records: DataFrame, lists: DataFrame) -> DataFrame:
    """Records per year and visa category, with the category name."""
    counts = (
        records
        .select(whole_number("i94yr").alias("year"), whole_number("i94visa").alias("visa_code"))
        .groupBy("year", "visa_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    named = _decode(counts, F.col("visa_code"), lists, "visa_l", "visa_category")
    return named.select("year", "visa_code", "visa_category", "arrivals")


def average_stay_by_country(records: DataFrame) -> DataFrame:
    """Travellers, mean and longest stay in days per country of citizenship."""
    stays = (
        records
        .where(
            F.col("arrdate").isNotNull()
            & F.col("depdate").isNotNull()
            & (F.col("depdate") >= F.col("arrdate"))
        )
        .select(
            whole_number("i94cit").alias("country_code"),
            (whole_number("depdate") - whole_number("arrdate")).alias("stay_days"),
        )
    )
    return stays.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.avg("stay_days").cast("double").alias("mean_stay_days"),
        F.max("stay_days").cast("int").alias("max_stay_days"),
    )


# Lower bounds, in days, of the stay-length bands; the last band is open.
STAY_BAND_STARTS = [0, 4, 8, 15, 31, 91, 181]


def stay_length_by_visa(records: DataFrame, lists: DataFrame) -> DataFrame:
    """Records per visa category and stay-length band, with the band's share of the category.

    Over records with an arrival and a departure day and departure on or after
    arrival (as in ``average_stay_by_country``): ``stay_days`` is departure
    minus arrival in whole days, banded by ``STAY_BAND_STARTS``.
    ``band_end_days`` is the band's last day, null for the open last band.
    """
    stay = whole_number("depdate") - whole_number("arrdate")
    start = F.lit(None).cast("int")
    end = F.lit(None).cast("int")
    for lower, upper in zip(STAY_BAND_STARTS, STAY_BAND_STARTS[1:] + [None]):
        start = F.when(stay >= lower, F.lit(lower)).otherwise(start)
        end = F.when(stay >= lower, F.lit(upper - 1 if upper is not None else None).cast("int")).otherwise(end)
    counts = (
        records.where(
            F.col("arrdate").isNotNull()
            & F.col("depdate").isNotNull()
            & (F.col("depdate") >= F.col("arrdate"))
        )
        .select(
            whole_number("i94visa").alias("visa_code"),
            start.alias("band_start_days"),
            end.alias("band_end_days"),
        )
        .groupBy("visa_code", "band_start_days", "band_end_days")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    named = _decode(counts, F.col("visa_code"), lists, "visa_l", "visa_category")
    return named.select(
        "visa_code", "visa_category", "band_start_days", "band_end_days", "arrivals",
        _share("arrivals", "visa_code").alias("share"),
    )


def gender_mix_by_port(records: DataFrame) -> DataFrame:
    """Records per port split by gender ('F', 'M', other), with the female share."""
    counts = (
        records
        .groupBy(F.col("i94port").alias("port"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if(F.col("gender") == "F").alias("female"),
            F.count_if(F.col("gender") == "M").alias("male"),
        )
    )
    return counts.select(
        "port", "arrivals", "female", "male",
        (F.col("arrivals") - F.col("female") - F.col("male")).alias("other"),
        F.try_divide(F.col("female"), F.col("female") + F.col("male")).cast("double").alias("female_share"),
    )


def top_origin_countries_per_port(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leading countries of citizenship per port, with their share."""
    counts = (
        records
        .where(F.col("i94port").isNotNull() & F.col("i94cit").isNotNull())
        .select(F.col("i94port").alias("port"), whole_number("i94cit").alias("country_code"))
        .groupBy("port", "country_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    order = Window.partitionBy("port").orderBy(F.desc("arrivals"), F.asc("country_code"))
    ranked = counts.withColumn("share", _share("arrivals", "port")).withColumn(
        "position", F.row_number().over(order)
    )
    return ranked.where(F.col("position") <= k).select(
        "port", F.col("position").cast("int"), "country_code", "arrivals", "share"
    )


def daily_arrivals_by_port(arrivals: DataFrame) -> DataFrame:
    """Distinct record numbers per actual arrival day and port."""
    dated = arrivals.where(F.col("arrdate").isNotNull()).select(
        sas_days_to_date("arrdate").alias("arrival_date"), F.col("i94port").alias("port"), "cicid"
    )
    return dated.groupBy("arrival_date", "port").agg(F.count_distinct("cicid").alias("arrivals"))


def late_arrival_report(arrivals: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows arriving before the reporting month, rows without a date."""
    arrival = sas_days_to_date("arrdate")
    late = period_index(F.year(arrival), F.month(arrival)) < period_index(
        whole_number("i94yr"), whole_number("i94mon")
    )
    counts = arrivals.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if(F.col("arrdate").isNull()).alias("null_arrival_rows"),
    )
    return counts.withColumn("late_share", (F.col("late_rows") / F.col("rows")).cast("double"))


def duplicate_record_ids(arrivals: DataFrame, records: DataFrame) -> DataFrame:
    """Record numbers carried by more than one distinct row, with row counts.

    ``records`` are the distinct whole rows of ``arrivals`` (``distinct_records``
    or ``stored_records``). Both sides are counted per record number, so only
    that one column is shuffled; the two counts meet on the same partitioning.
    """
    number = whole_number("cicid", "bigint").alias("immigration_number")
    repeated = (
        records.where(F.col("cicid").isNotNull())
        .groupBy(number)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") > 1)
    )
    rows = arrivals.where(F.col("cicid").isNotNull()).groupBy(number.alias("_number")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # Null-safe: a cicid that is no whole number (NaN) forms its own group.
    joined = repeated.join(rows, F.col("immigration_number").eqNullSafe(F.col("_number")))
    return joined.select("immigration_number", "rows", "distinct_rows")


def age_birth_year_mismatches(arrivals: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Records whose age differs from reporting year minus birth year by more than ``tolerance``."""
    bad = arrivals.where(
        F.col("i94yr").isNotNull()
        & F.col("i94bir").isNotNull()
        & F.col("biryear").isNotNull()
        & (F.abs(F.col("i94yr") - F.col("biryear") - F.col("i94bir")) > tolerance)
    )
    return bad.select(
        whole_number("cicid", "bigint").alias("immigration_number"),
        whole_number("i94yr").alias("year"),
        whole_number("i94bir").alias("age"),
        whole_number("biryear").alias("birth_year"),
    ).distinct()


def unknown_port_codes(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Port codes of arrival rows that the port list lacks, with rows and year span."""
    per_port = arrivals.where(F.col("i94port").isNotNull()).groupBy(F.col("i94port").alias("port")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(whole_number("i94yr")).alias("first_year"),
        F.max(whole_number("i94yr")).alias("last_year"),
    )
    # The port list has at most one row per line of its fixed line range.
    known = F.broadcast(ports.select(F.col("code").alias("port")))
    return per_port.join(known, "port", "left_anti")


def heavy_hitter_ports(arrivals: DataFrame, support: float = 0.01) -> DataFrame:
    """Ports with at least ``support`` of all rows, from a one-pass frequent-items summary."""
    hits = heavy_hitters(arrivals, "i94port", support=support)
    return hits.select(F.col("item").alias("port"), F.col("estimated_count").alias("estimated_arrivals"))


def sample_arrivals_by_port(
    arrivals: DataFrame, fraction: float = 0.01, min_per_port: int = 20, seed: int = 42
) -> DataFrame:
    """A repeatable sample of arrival rows, stratified by port.

    Each port keeps about ``fraction`` of its rows, and small ports at least
    about ``min_per_port`` rows. A row is kept when a hash of its content and
    ``seed`` falls below its port's rate, so the same input and seed give the
    same sample on any cluster. ``sampling_rate`` is the port's rate, for
    weighting estimates.
    """
    # One row per port, kept in the shared checkpoint folder; after a size
    # check it is broadcast, so the arrival rows are never shuffled by port
    # (a port may hold a third of them).
    sizes = broadcast_if_small(
        checkpointed(arrivals.groupBy("i94port").agg(F.count(F.lit(1)).alias("_port_rows")))
    )
    rate = F.least(
        F.lit(1.0),
        F.greatest(F.lit(fraction), F.lit(float(min_per_port)) / F.col("_port_rows")),
    )
    rated = arrivals.join(sizes, arrivals.i94port.eqNullSafe(sizes.i94port), "inner").drop(
        sizes.i94port
    ).withColumn("sampling_rate", rate)
    draw = uniform_hash(*arrivals.columns, seed=seed)
    return rated.where(draw < F.col("sampling_rate")).select(*arrivals.columns, "sampling_rate")


def overstay_report(records: DataFrame) -> DataFrame:
    """Records departing after their admitted-until date, per port and reporting year.

    Over distinct records with a departure day and an admitted-until date
    (``dtaddto`` as MMddyyyy; ``D/S`` and other non-dates are left out):
    ``records`` counts them, ``overstays`` those whose departure is later than
    the admitted-until date, ``overstay_share`` their share and
    ``mean_days_over`` the mean number of days past the date among overstays.
    """
    from starmart.functions.dates import parse_date_text

    departure = sas_days_to_date("depdate")
    until = parse_date_text("dtaddto", "MMddyyyy")
    dated = records.select(
        F.col("i94port").alias("port"), whole_number("i94yr").alias("year"),
        departure.alias("departure"), until.alias("until"),
    ).where(F.col("departure").isNotNull() & F.col("until").isNotNull())
    over = F.datediff("departure", "until")
    counts = dated.groupBy("port", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(over > 0).alias("overstays"),
        F.avg(F.when(over > 0, over)).cast("double").alias("mean_days_over"),
    )
    return counts.select(
        "port", "year", "records", "overstays",
        (F.col("overstays") / F.col("records")).cast("double").alias("overstay_share"),
        "mean_days_over",
    )


def visitors_present_by_month(records: DataFrame) -> DataFrame:
    """Visitors in the country at each reporting month's end, per address state.

    A record is present from the month of its arrival until the month before
    its departure; one without a departure date counts in ``open_stays``
    instead. Months are those that the table reports. Records become changes
    per state and month first (one more in the arrival's month, one less in
    the departure's), and running totals over these few rows give the stock.
    """
    month = whole_number("i94mon")
    reported = (
        records.where(month.between(1, 12))
        .select((whole_number("i94yr") * 12 + month - 1).alias("at"))
        .where("at is not null")
        .distinct()
    )
    first, last = reported.agg(F.min("at"), F.max("at")).first()

    def month_of(days: str) -> Column:
        date = sas_days_to_date(days)
        return period_index(F.year(date), F.month(date)) - 1

    # Stays that began before the first reported month count from that month on.
    stays = records.where("arrdate is not null").select(
        F.col("i94addr").alias("state_code"),
        F.greatest(month_of("arrdate"), F.lit(first)).alias("came"),
        month_of("depdate").alias("left"),
    )
    changes = (
        stays.where("left is null or left > came")
        .select(
            "state_code",
            F.explode(
                F.array(
                    F.struct(F.col("came").alias("at"), F.lit(1).alias("change"), F.col("left").isNull().alias("open")),
                    F.struct(F.col("left").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("open")),
                )
            ).alias("c"),
        )
        .select("state_code", "c.*")
        .where(F.col("at") <= F.lit(last))
        .groupBy("state_code", "at")
        .agg(
            F.sum(F.when(~F.col("open"), F.col("change")).otherwise(0)).alias("present"),
            F.sum(F.when(F.col("open"), F.col("change")).otherwise(0)).alias("open_stays"),
        )
    )
    by_month = Window.partitionBy("state_code").orderBy("at")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A total holds until the state's next change.
    totals = changes.select(
        "state_code", "at",
        F.coalesce(F.lead("at").over(by_month) - 1, F.lit(last)).alias("until"),
        F.sum("present").over(so_far).alias("present"),
        F.sum("open_stays").over(so_far).alias("open_stays"),
    )
    return (
        totals.where("present > 0 or open_stays > 0")
        .withColumn("at", F.explode(F.sequence("at", "until")))
        .join(reported, "at", "left_semi")
        .select(
            F.floor(F.col("at") / 12).cast("int").alias("year"),
            (F.col("at") % 12 + 1).cast("int").alias("month"),
            "state_code", "present", "open_stays",
        )
    )


def visa_class_mix_by_port(records: DataFrame) -> DataFrame:
    """Records per port, year and visa class, with the class's share of the port-year."""
    counts = (
        records
        .select(F.col("i94port").alias("port"), whole_number("i94yr").alias("year"), F.col("visatype").alias("visa_class"))
        .groupBy("port", "year", "visa_class")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    return counts.withColumn("share", _share("arrivals", "port", "year"))


def residence_vs_citizenship(records: DataFrame, lists: DataFrame) -> DataFrame:
    """Records per year and (citizenship, residence) country pair, with both names.

    ``lives_abroad`` marks pairs whose residence differs from the citizenship;
    a null residence is its own group and never counts as abroad.
    """
    counts = (
        records
        .select(
            whole_number("i94yr").alias("year"),
            whole_number("i94cit").alias("citizenship_code"),
            whole_number("i94res").alias("residence_code"),
        )
        .groupBy("year", "citizenship_code", "residence_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    named = _decode(counts, F.col("citizenship_code"), lists, "cntry_l", "citizenship_name")
    named = _decode(named, F.col("residence_code"), lists, "cntry_l", "residence_name")
    abroad = F.coalesce(F.col("residence_code") != F.col("citizenship_code"), F.lit(False))
    return named.select(
        "year", "citizenship_code", "citizenship_name", "residence_code", "residence_name",
        abroad.alias("lives_abroad"), "arrivals",
    )


def _is_whole(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) & (c == F.rint(c))


def arrival_rejections(arrivals: DataFrame) -> DataFrame:
    """Every arrival row with ``reason``: null when valid, else the first rule it breaks."""
    bad_id = ~_is_whole(F.col("cicid"))
    month = F.col("i94mon")
    bad_period = ~_is_whole(F.col("i94yr")) | ~_is_whole(month) | ~month.between(1, 12)
    reason = F.when(bad_id, F.lit("missing_id")).when(
        F.coalesce(bad_period, F.lit(True)), F.lit("bad_period")
    )
    return arrivals.withColumn("reason", reason)


def quarantined_arrivals(arrivals: DataFrame) -> DataFrame:
    """Rows that cannot enter the fact table, with the reason."""
    return (
        arrival_rejections(arrivals)
        .where(F.col("reason").isNotNull())
        .select("cicid", "i94yr", "i94mon", "i94port", "source_file", "reason")
    )


def valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """Rows that pass validation, unchanged."""
    return arrival_rejections(arrivals).where(F.col("reason").isNull()).drop("reason")


def reconcile_fact_to_raw(arrivals: DataFrame, records: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw rows, distinct raw rows and fact rows per reporting month.

    ``records`` are the distinct whole rows of ``arrivals`` (``distinct_records``
    or ``stored_records``) and ``fact`` the fact table built from them, so each
    count is a grouped count with map-side partial aggregation; no step here
    shuffles whole rows.
    """
    def per_month(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(
            whole_number("i94yr").alias("year"), whole_number("i94mon").alias("month")
        ).agg(F.count(F.lit(1)).alias(alias))

    raw = per_month(arrivals, "raw_rows")
    distinct = per_month(records, "distinct_raw_rows").withColumnsRenamed({"year": "_y", "month": "_m"})
    facts = fact.groupBy(F.col("year").alias("_fy"), F.col("month").alias("_fm")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    joined = raw.join(
        distinct, raw.year.eqNullSafe(distinct._y) & raw.month.eqNullSafe(distinct._m), "left"
    ).join(
        facts, F.col("year").eqNullSafe(F.col("_fy")) & F.col("month").eqNullSafe(F.col("_fm")), "left"
    ).select(
        "year", "month", "raw_rows",
        F.coalesce("distinct_raw_rows", F.lit(0)).alias("distinct_raw_rows"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
    )
    return joined.withColumn("dropped", F.col("raw_rows") - F.col("fact_rows"))


__all__ = [
    "age_birth_year_mismatches",
    "age_distribution_by_visa",
    "airline_share_by_port",
    "approx_age_quantiles_by_port",
    "approx_distinct_travellers_by_port",
    "arrival_rejections",
    "arrivals_by_citizenship_country",
    "arrivals_by_mode",
    "arrivals_by_visa_category_year",
    "average_stay_by_country",
    "daily_arrivals_by_port",
    "duplicate_record_ids",
    "gender_mix_by_port",
    "heavy_hitter_ports",
    "late_arrival_report",
    "overstay_report",
    "port_arrival_mode_shift",
    "residence_vs_citizenship",
    "visa_class_mix_by_port",
    "quarantined_arrivals",
    "reconcile_fact_to_raw",
    "distinct_records",
    "sample_arrivals_by_port",
    "stay_length_by_visa",
    "stored_records",
    "top_origin_countries_per_port",
    "unknown_port_codes",
    "valid_arrivals",
]
