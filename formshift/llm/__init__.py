"""Operations on text corpora that are to become training data: duplicates,
contamination, languages, quality, secrets, licences, preference pairs, exact
vector search, packing and sharding. Each module holds one operator and the
ready-made job that applies it to a folder of Parquet tables."""
