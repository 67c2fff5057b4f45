"""Operations on text and embedding corpora for preparing training data."""
