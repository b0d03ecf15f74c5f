"""Text corpus preprocessing for language model training.

Each operator has its own module, so it requires only its own third-party dependencies:

``language``         identify languages using prediction by partial matching (PPM)
``line_templates``   drop boilerplate lines whose template recurs across documents
``near_duplicates``  cluster near-duplicates with one-permutation MinHash
``passages``         deduplicate word sequences across the corpus, keeping the first occurrence
``contamination``    detect passages that overlap with benchmark items
``toxicity``         score toxicity with sparse logistic regression
``quality``          score quality with boosted trees
``byte_pairs``       encode texts as token ids and decode them
``chat``             format conversations with loss masks and attachments
``search``           run exact top-k inner product search

``reports`` applies these operators to the tables in a data folder.
"""
