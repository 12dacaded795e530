"""Two feed-forward networks over word vectors, with data-parallel training and model persistence."""

__all__ = []
