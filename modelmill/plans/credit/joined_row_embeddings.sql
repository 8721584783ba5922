{{account_embeddings}}
