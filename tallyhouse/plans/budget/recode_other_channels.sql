-- Each channel, or 'Other' for an unknown one.
SELECT row_id, channel,
       if(channel IN ('Retail', 'Wholesale', 'Online', 'Export', 'Partner', ''), channel, 'Other') AS channel_group
FROM budget_sheet
