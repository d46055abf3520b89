SELECT source_order, listing_id, block_id, block_size FROM blocked_adverts WHERE block_size > 1
