"""The sync pipeline: resumable runs, reusable steps, and the jobs composed from them."""
