"""Streaming queries: each runs its stream over what has landed and returns
the resulting table.  Checkpoints and state live below ``spark.checkpoint.dir``,
so running a query again resumes from its checkpoint."""
from candyfloss.streaming.attribution import stream_customer_attribution
from candyfloss.streaming.daily import stream_campaign_daily
from candyfloss.streaming.leads import stream_lead_post_outcomes, stream_lead_posts
from candyfloss.streaming.overview import stream_channel_overview
from candyfloss.streaming.uploads import stream_sales_uploads

__all__ = ["stream_campaign_daily", "stream_channel_overview", "stream_customer_attribution",
           "stream_lead_post_outcomes", "stream_lead_posts", "stream_sales_uploads"]
