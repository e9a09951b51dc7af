"""Registry jobs: listings, eligibility, validation and snapshot changes.

Jobs that change the registry write a new snapshot folder and never overwrite
the snapshot they read; rejected changes go to a side table with a reason.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from pvfleet.operators import registry
from pvfleet.schemas import SITES
from pvfleet.session import prepare, work_dir
from pvfleet.sources.tables import read_table


def _read(spark, base, *names):
    prepare(spark)
    return [read_table(spark, base, n) for n in names]


def list_sites(spark, base):
    """Enabled sites in display order; the first is the default."""
    (s,) = _read(spark, base, "sites")
    return registry.list_sites(s)


def route_sites(spark, base):
    """Enabled sites by vendor, then name, for polling."""
    (s,) = _read(spark, base, "sites")
    return registry.route_sites(s)


def inverter_inventory(spark, base):
    """Configured register-polled inverters of enabled sites."""
    (s,) = _read(spark, base, "sites")
    return registry.inverter_inventory(s)


def weather_sites(spark, base):
    """Enabled sites with both coordinates."""
    (s,) = _read(spark, base, "sites")
    return registry.weather_sites(s)


def validate_sites(spark, base):
    """Each proposed insert checked for required fields, vendor and a unique name."""
    s, c = _read(spark, base, "sites", "site_changes")
    return registry.validate_sites(s, c)


def seed_sites(spark, base):
    """The registry plus every valid proposed site."""
    s, c = _read(spark, base, "sites", "site_changes")
    return registry.seed_sites(s, c)


def update_sites(spark, base):
    """Coordinates, location and inverter lists after the feed's updates."""
    s, c = _read(spark, base, "sites", "site_changes")
    return registry.update_sites(s, c)


def patch_inverter(spark, base):
    """Inverter lists after the feed's serial patches."""
    s, c = _read(spark, base, "sites", "site_changes")
    return registry.patch_inverter(s, c)


def evolve_schema(spark, base):
    """The registry snapshot brought to the current sites schema."""
    prepare(spark)
    # Read without a declared schema: the point is to accept older snapshots.
    s = spark.read.parquet(f"{base.rstrip('/')}/sites.parquet")
    return registry.evolve_schema(s)


def apply_site_changes(spark, base, snapshot_out=None, rejects_out=None):
    """Apply the whole change feed and write a new snapshot plus the rejected changes.

    Returns the new snapshot read back from where it was written.
    """
    s, c = _read(spark, base, "sites", "site_changes")
    snapshot, rejects = registry.apply_site_changes(s, c)
    out = snapshot_out or work_dir(spark, "sites-snapshot")
    snapshot.write.mode("errorifexists").parquet(out)
    rejects.write.mode("errorifexists").parquet(rejects_out or work_dir(spark, "site-changes-rejected"))
    return spark.read.schema(SITES).parquet(out)
