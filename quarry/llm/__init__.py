"""Operations for preparing language-model training data: cleaning, deduplication, tokenization and search."""
