"""What the transit pass exports of the past sent, and whether they were right.

``pass_history`` holds a row for each line that a run exported.  A run is
known by its ``run_id``; its time is the earliest ``run_ts`` logged under it,
because some runs logged a later time every few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.cards import PASS_PREFIX, card_key_of_party, padded_card, pass_number
from campusflow.operators.transit import TRANSIT_FEE, fee_rows


def history_runs(history: DataFrame) -> DataFrame:
    """Per run: lines and distinct passes, first and last pass, and when it logged them.

    Repeated lines are first counted per pass, which spreads a large run over
    all tasks.
    """
    per_pass = history.groupBy("run_id", "cardnumber").agg(
        F.count(F.lit(1)).alias("n"), F.min("run_ts").alias("first"), F.max("run_ts").alias("last")
    )
    return per_pass.groupBy("run_id").agg(
        F.sum("n").alias("passes"),
        F.count("cardnumber").alias("distinct_passes"),
        F.min("cardnumber").alias("first_pass"),
        F.max("cardnumber").alias("last_pass"),
        F.min("first").alias("first_logged"),
        F.max("last").alias("last_logged"),
    )


def numbered_runs(history: DataFrame) -> DataFrame:
    """(run_id, run_time, run): all runs, numbered from 0 in order of time, then ID.

    There is a row per run, so numbering them in one task is no burden.
    """
    runs = history.groupBy("run_id").agg(F.min("run_ts").alias("run_time"))
    return runs.withColumn("run", F.row_number().over(Window.orderBy("run_time", "run_id")) - 1)


def pass_validity(history: DataFrame) -> DataFrame:
    """Each pass's unbroken stretches of runs, with the run that revoked it.

    A run replaces the list of valid passes, so a pass is valid from a run that
    lists it until the next that doesn't.  Within a stretch, the number of the
    run less the position among the pass's runs stays the same.
    """
    runs = numbered_runs(history)
    runs = runs.withColumn("following", F.lead("run_id").over(Window.orderBy("run")))
    listed = history.select("run_id", "cardnumber").distinct().join(runs, "run_id")
    position = F.row_number().over(Window.partitionBy("cardnumber").orderBy("run"))
    stretches = listed.withColumn("_stretch", F.col("run") - position).groupBy("cardnumber", "_stretch")
    ends = stretches.agg(
        F.min(F.struct("run", "run_id")).alias("first"),
        F.max(F.struct("run", "run_id", "following")).alias("last"),
        F.count(F.lit(1)).alias("runs"),
    )
    return ends.select(
        "cardnumber",
        F.col("first.run_id").alias("first_run"),
        F.col("last.run_id").alias("last_run"),
        "runs",
        F.col("last.following").alias("revoked_by"),
    )


def _first_run_from(rows: DataFrame, moment: str, runs: DataFrame) -> DataFrame:
    """Add ``run``: the number of the first run at or after ``moment``.

    Rows after the last run drop out.  Rows meet the runs through a calendar
    with a row per day, which holds the number of runs before the day and the
    times of its own runs, so no row is compared with every run.
    """
    days = runs.groupBy(F.to_date("run_time").alias("day")).agg(F.collect_list("run_time").alias("times"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(days, "day", "left")
    times = F.coalesce("times", F.array().cast("array<timestamp_ntz>"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = calendar.select("day", times.alias("times"), F.coalesce(F.sum(F.size(times)).over(earlier), F.lit(0)).alias("before"))
    first_day = span.select("first").scalar()
    dated = rows.withColumn("day", F.greatest(F.to_date(moment), first_day))
    past = F.size(F.filter("times", lambda t: t < F.col(moment)))
    placed = dated.join(calendar, "day").withColumn("run", (F.col("before") + past).cast("int"))
    # On the last day, rows after its last run get the number of a run that does not exist.
    return placed.where(F.col("run") < runs.select(F.count(F.lit(1))).scalar()).drop("day", "times", "before")


def paid_spells(ledger: DataFrame, terms: DataFrame, runs: DataFrame, fee_code: str = TRANSIT_FEE) -> DataFrame:
    """(party_key, since, until): runs at which a student had paid an active term's fee.

    Fee rows are summed per student, term and the first run that could see
    them, so a busy account has at most one row per run when its balance is
    added up.  A term's active runs follow each other, since runs are numbered
    by time.
    """
    active = terms.join(runs, F.col("run_time").between(F.col("pass_start"), F.col("pass_end"))).groupBy("term_code")
    active = active.agg(F.min("run").alias("opens"), F.max("run").alias("closes"))
    fees = fee_rows(ledger, fee_code).select("party_key", "term_code", "entry_ts", "amount")
    fees = _first_run_from(fees.join(active.select("term_code"), "term_code", "left_semi"), "entry_ts", runs)
    steps = fees.groupBy("party_key", "term_code", "run").agg(F.sum("amount").alias("change"))
    order = Window.partitionBy("party_key", "term_code").orderBy("run")
    steps = steps.select(
        "party_key",
        "term_code",
        "run",
        F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("net"),
        (F.lead("run").over(order) - 1).alias("until"),
    )
    since, until = F.greatest("run", "opens"), F.least("until", "closes")  # least ignores the missing end
    spells = steps.where(F.col("net") > 0).join(active, "term_code")
    return spells.select("party_key", since.alias("since"), until.alias("until")).where("since <= until")


def pass_audit(
    history: DataFrame,
    terms: DataFrame,
    ledger: DataFrame,
    parties: DataFrame,
    cards: DataFrame,
    fee_code: str = TRANSIT_FEE,
    prefix: str = PASS_PREFIX,
) -> DataFrame:
    """Passes that a past run should have sent but didn't, or sent without a paid fee.

    The passes due at a run follow from the ledger rows and cards that existed
    by then and the terms active at that time.
    """
    runs = numbered_runs(history)
    keys = parties.select("party_key", card_key_of_party(F.col("party_id")).alias("card_key"))
    paid = paid_spells(ledger, terms, runs, fee_code).join(keys, "party_key").select("card_key", "since", "until")
    number = pass_number(F.col("card_number"), F.col("issue_number"), prefix)
    issued = cards.select(padded_card(F.col("card_number")).alias("card_key"), number.alias("cardnumber"), "issued_ts")
    held = _first_run_from(issued, "issued_ts", runs).select("card_key", "cardnumber", F.col("run").alias("_issued"))
    spells = paid.join(held, "card_key").select("cardnumber", F.greatest("since", "_issued").alias("since"), "until")
    due = spells.where("since <= until").distinct()
    due = due.select(F.explode(F.sequence("since", "until")).alias("run"), "cardnumber", F.lit(True).alias("due"))
    sent = history.select("run_id", "cardnumber").distinct().join(runs.select("run_id", "run"), "run_id")
    sent = sent.select("run", "cardnumber", F.lit(False).alias("due"))

    def only(due: bool) -> Column:
        return F.bool_and(F.col("due") if due else ~F.col("due"))

    problem = F.when(only(True), "missing").when(only(False), "unearned")
    both = due.unionByName(sent).groupBy("run", "cardnumber").agg(problem.alias("problem"))
    return both.where(F.col("problem").isNotNull()).join(runs, "run").select("run_id", "cardnumber", "problem")
