"""Jobs that prepare language-model training data: cleaning, deduplication,
mixing, tokenizing, sharding, search and scoring, each as a Spark job."""
