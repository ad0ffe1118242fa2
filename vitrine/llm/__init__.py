"""Preparing text collections for language-model training.

Every operator takes DataFrames and returns DataFrames, and works on
collections far larger than one machine's memory:

* ``exact_copies``   exact duplicates, compared by lists of chunk identifiers
* ``simhash``        near duplicates, by Hamming distance of SimHash fingerprints
* ``passages``       passages that several documents share, edits included
* ``mixing``         order of documents that follows target weights of their sources
* ``byte_pairs``     byte-level BPE encoding and decoding
* ``personal_data``  e-mail addresses, IP addresses, card, phone and account numbers
* ``quality``        text quality by how well labelled text compresses it
* ``languages``      language of web pages from text, markup, address and host
* ``main_text``      main text of web pages, without menus, adverts and comments
* ``neighbours``     nearest vectors by vantage-point trees
* ``vector_codes``   short codes for vectors, by the nearest entries of codebooks
* ``tool_calls``     tool calls of chats linked to their results
* ``chat_repair``    cheapest edits that give a conversation a sound structure
* ``components``     connected components, used by the duplicate finders

``jobs`` applies each of them to a folder of tables.
"""
