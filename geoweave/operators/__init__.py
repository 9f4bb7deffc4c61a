"""DataFrame-to-DataFrame operators: aggregates, upsert views, joins, changelogs and scans."""
