"""Compositions of operators into marts, check suites and refresh jobs."""
