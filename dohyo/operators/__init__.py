"""DataFrame -> DataFrame building blocks shared by the jobs: bout results
and athlete sides, form windows, ranks, style statistics, predictions,
forum and search, page sections, ordering helpers and lake typing."""
