"""frostline: curation, enrichment and publishing of refrigerant-charge inspection
records on Spark. See README.md; the job entry point is ``frostline.plans.jobs``."""

__version__ = "0.1.0"
