"""Composite reports work out large intermediates once, and rows that meet in one partition stay there."""

from conftest import data_dir
from rentroll.operators import clean, conform
from rentroll.plans import jobs
from rentroll.plans.portfolio import Portfolio


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_charges_are_shuffled_once_to_collapse_repeats_and_to_meet_their_leases(spark, capsys):
    p = Portfolio.from_path(spark, data_dir("odd"))
    keys = ["lease_id", "tenant_id", "unit_id"]
    leases = p.clean_leases.checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        laid_out = conform.conform_charges(clean.clean_charges(p.raw["charges"], *keys), leases)
        assert plan(laid_out, capsys).count("Exchange hashpartitioning") == 2
        assert plan(p.conform_charges, capsys).count("Exchange hashpartitioning") <= 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plain = conform.conform_charges(clean.clean_charges(p.raw["charges"]), leases)
    assert plain.count() > 0 and plain.exceptAll(laid_out).isEmpty() and laid_out.exceptAll(plain).isEmpty()


def test_dashboards_read_charges_once_for_all_panels(spark):
    for job in (jobs.leasing_dashboard, jobs.financial_dashboard):
        files = job(spark, data_dir("sf0.001")).inputFiles()
        assert files and not any("/charges" in f or "payment_allocations" in f for f in files), job.__name__


def test_shared_allocations_carry_only_what_reports_read(spark):
    p = Portfolio.from_path(spark, data_dir("sf0.001"))
    whole = p.conform_allocations.count()
    shared = p.share("conform_allocations").conform_allocations
    assert shared.count() == whole > 0
    assert set(shared.columns) == {"payment_id", "charge_id", "property_id", "tenant_id", "allocated_amount", "allocation_date"}


def test_bucket_moves_stay_with_their_tenant(spark, capsys):
    moves = plan(jobs.delinquency_migration(spark, data_dir("sf0.001")), capsys)
    assert "hashpartitioning(tenant_id" in moves and "hashpartitioning(tenant_id#" in moves
    assert not any("Exchange hashpartitioning(tenant_id" in line and "month_end" in line for line in moves.splitlines())
