"""Jobs and queries built from the operators.

* :mod:`lexitag.plans.incremental` - the incremental matching job and rebuilds.
* :mod:`lexitag.plans.replay` - daily replays and monthly backfills.
* :mod:`lexitag.plans.stages` - each stage of one run as a query.
* :mod:`lexitag.plans.audits` - curation and validation reports.
* :mod:`lexitag.plans.estimates` - sketches and review samples.
* :mod:`lexitag.plans.shared_tables` - the operator on other tables.
"""
