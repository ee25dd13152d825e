-- Whatever the batches were, the stream ends at the dashboard's counts.
SELECT temperament, breeds, friendly_breeds FROM {{friendly_trait_frequency}}
