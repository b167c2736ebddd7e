"""Operations of a training-data pipeline: deduplication, filtering, packing, search and scoring."""
