"""Link graph structure analysis and page ranking jobs."""
