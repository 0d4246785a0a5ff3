"""Writers for marketplace CSV chunks, upload archives and the category index."""
