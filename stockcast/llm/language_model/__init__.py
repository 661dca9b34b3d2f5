"""Text scoring with a trigram model stored in sharded, memory-mapped Elias-Fano tries.

The model uses interpolated absolute discounting (discount 1) over an add-one smoothed unigram model::

    P(w | h) = max(c(h w) - 1, 0) / c(h) + successors(h) / c(h) * P(w | shorter h)
    P(w)     = (c(w) + 1) / (tokens + distinct tokens + 1)

All n-grams in the corpus are counted. Singletons contribute only to their context's backoff weight,
so they need no trie node. The vocabulary and tries are never collected or broadcast: each text block
looks up its distinct n-grams in the shards and receives quantized probability codes.

Train with ``model = train_model(tokenize(docs))``, then call ``score_corpus(model)`` to score the same documents
or ``score_blocks(tokenize(new_docs), model)`` to score new ones.
"""

from stockcast.llm.language_model.blocks import tokenize
from stockcast.llm.language_model.scoring import score_blocks, score_corpus
from stockcast.llm.language_model.training import TrigramModel, train_model

__all__ = ["TrigramModel", "score_blocks", "score_corpus", "tokenize", "train_model"]
