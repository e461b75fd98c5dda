"""DataFrame -> DataFrame operators: graph, tf-idf, retrieval, similarity join, timing."""
