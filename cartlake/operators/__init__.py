"""DataFrame -> DataFrame operators: bronze, silver, snapshots, gold and reports."""
