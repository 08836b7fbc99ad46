"""SentencePiece encoding and decoding, with token offsets into the original text."""
