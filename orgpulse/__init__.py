"""Product-usage analytics on Spark: from a raw event feed to marts, scorecards and reports."""
