"""Query plans: metrics, reports, refresh jobs and retrieval, each a function of (spark, root)."""
