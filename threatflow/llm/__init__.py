"""Jobs that prepare text corpora for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function:
``chat`` (reply trees to chat text), ``packing`` (token sequences filled to the
brim), ``warc`` (legacy web archives to WARC), ``licenses`` (licence wording in
texts), ``simhash`` and ``embeddings`` (near-duplicates), ``mixing`` (sources
to target weights), ``repeats`` (passages that repeat), ``lexical`` (ranked search),
``negatives`` (hard negatives), ``sharding``, ``quality_classifier`` and ``quality_rules``.
``queries`` applies them to a folder of tables.
"""
