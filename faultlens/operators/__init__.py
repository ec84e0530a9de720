"""DataFrame -> DataFrame operators of the fault impact and diagnosis jobs."""
