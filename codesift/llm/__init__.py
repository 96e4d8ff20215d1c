"""Operations that prepare text for training language models: filtering, deduplication, search, tokens."""
